"""Backfill the store by crawling full listings whose page count is not known in advance."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from lexharvest.operators.extraction import (
    DEFAULT_EXTRACTION,
    PAGE_ORDER,
    ExtractionSettings,
    cells_to_records,
)
from lexharvest.plans.batches import validate_batch
from lexharvest.plans.load import load
from lexharvest.primitives.relational import lookup
from lexharvest.rules import RuleSet
from lexharvest.sinks.store import Store
from lexharvest.sources.listings import LISTING_TABLE, html_rows, explode_rows
from lexharvest.sources.markup import Layout
from lexharvest.sources.sites import PageSource, fetch_pages, build_page_requests
from lexharvest.workspace import checkpoint, observed, save_table

# Pagination stops after this many consecutive pages with no response or no listing rows.
MAX_CONSECUTIVE_EMPTY_PAGES = 3


def crawl_listings(
    agencies: DataFrame,
    sites: PageSource,
    max_empty_pages: int = MAX_CONSECUTIVE_EMPTY_PAGES,
    layout: Layout = LISTING_TABLE,
) -> DataFrame:
    """Fetch every page of each agency's listing, with the parsed rows in ``content``.

    Pages are requested in rounds, doubling the crawl depth each round for unfinished listings.
    A listing of n pages takes about log n rounds and is fetched by many tasks in parallel. The
    trade-off is that the last round fetches past the end, by less than the listing's length.
    """
    if max_empty_pages < 1:
        raise ValueError("a listing needs at least one barren page to end")
    # Treat each agency's crawl as a separate run.
    run_id = shiftrightunsigned(xxhash64("entity"), 24).alias("run_id")
    listings = agencies.select(run_id, "entity", "listing_url")
    page_dfs = []
    last_page_dfs = []
    start_page = 0
    end_page = 2 * max_empty_pages
    unfinished = True
    while unfinished:
        requests = build_page_requests(listings, lit(start_page), lit(end_page))
        page_dfs.append(
            save_table(fetch_pages(requests, sites, partial(html_rows, layout=layout)))
        )
        recent_pages = reduce(DataFrame.union, page_dfs[-2:]).filter(
            col("page_num") > start_page - max_empty_pages
        )
        is_unfinished = col("last_page").isNull()
        crawl_status = listings.join(
            _find_last_pages(recent_pages, max_empty_pages), "entity", "left"
        )
        crawl_status, counts = observed(
            save_table, crawl_status, unfinished=count_if(is_unfinished)
        )
        last_page_dfs.append(
            crawl_status.filter(~is_unfinished).select("entity", "last_page")
        )
        listings = crawl_status.filter(is_unfinished).drop("last_page")
        unfinished = counts["unfinished"]
        start_page, end_page = end_page, 2 * end_page
    fetched_pages = reduce(DataFrame.union, page_dfs)
    last_pages = reduce(DataFrame.union, last_page_dfs)
    pages = lookup(fetched_pages, last_pages, ["entity"], spread_by=["page_num"])
    return pages.filter(col("page_num") <= col("last_page")).drop("last_page")


def backfill(
    agencies: DataFrame,
    sites: PageSource,
    rules: RuleSet,
    store: Store,
    max_empty_pages: int = MAX_CONSECUTIVE_EMPTY_PAGES,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Crawl the agencies' full listings and load the documents missing from ``store``.

    Returns the ``pages_walked``, ``pages_ok``, ``extracted``, ``valid`` and ``inserted`` counts
    and the ``oldest_inserted`` date for each agency. Safe to rerun.
    """
    pages = crawl_listings(agencies, sites, max_empty_pages, settings.layout)
    cells = explode_rows(pages, col("content"), instead_of="content")
    records = checkpoint(cells_to_records(cells, agencies, "fetched_at", settings))
    batch = validate_batch(records, rules, PAGE_ORDER)
    inserted = load(batch, store, complete_links=True).regulations.read_back()

    def count_by_entity(rows: DataFrame, count_col: str, *extra_aggs) -> DataFrame:
        return rows.groupBy("entity").agg(count("*").alias(count_col), *extra_aggs)

    counters = [
        count_by_entity(
            pages, "pages_walked", count_if(col("outcome") == "ok").alias("pages_ok")
        ),
        count_by_entity(records, "extracted"),
        count_by_entity(batch.records, "valid"),
        count_by_entity(
            inserted, "inserted", F.min("created_at").alias("oldest_inserted")
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "entity", "left"), counters
    ).fillna(0)


def _find_last_pages(pages: DataFrame, max_empty_pages: int) -> DataFrame:
    """Find the page ending each entity's first streak of ``max_empty_pages`` empty pages, if any."""
    page_num = col("page_num")
    empty_pages = pages.filter(coalesce(size("content"), lit(0)) <= 0)
    return (
        empty_pages.select(
            "entity",
            explode(sequence(page_num, page_num + max_empty_pages - 1)).alias("page"),
        )
        .groupBy("entity", "page")
        .count()
        .filter(col("count") == max_empty_pages)
        .groupBy("entity")
        .agg(F.min("page").alias("last_page"))
    )
