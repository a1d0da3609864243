"""Jobs that fetch pages and extract records from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexharvest.functions.text import clean_text, sentence_case
from lexharvest.operators import crawl_history, extraction
from lexharvest.operators.extraction import PAGE_ORDER
from lexharvest.plans.ingest import extract
from lexharvest.queries.inputs import listing_pages, page_requests
from lexharvest.schemas import CELLS, LISTING_PAGES, RECORD_FIELDS
from lexharvest.sources.listings import parse_listings, parse_rows
from lexharvest.sources.markup import Field, Layout, Selector
from lexharvest.sources.sites import (
    SCHEDULED_MAX_PAGES,
    LiveSites,
    RecordedPageSource,
    fetch_pages,
)
from lexharvest.sources.tables import read_table, repartition_small_scan
from lexharvest.workspace import new_scratch_path, save_table

NAVIGATION_MENU = Layout(
    container=Selector("nav"),
    row=Selector("li"),
    fields=(
        Field("raw_title", (Selector("a"),)),
        Field("href", (Selector("a"),), "href"),
    ),
)


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URL of every page that the crawl runs request, for review before fetching."""
    return page_requests(spark, data_dir).drop("started_at")


def fetch_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each scheduled run's pages from the recorded responses, keeping failures as rows."""
    page_source = RecordedPageSource(read_table(spark, data_dir, "listing_pages"))
    responses = fetch_pages(
        page_requests(spark, data_dir, SCHEDULED_MAX_PAGES), page_source
    )
    return responses.withColumnRenamed("content", "html").select(
        "run_id", "page_num", "url", "page_id", "http_status", "outcome", "html"
    )


def fetch_live_sites(
    spark: SparkSession, data_dir: str, page_source: LiveSites | None = None
) -> DataFrame:
    """Download each run's pages from the web and save them with the ``listing_pages`` columns.

    The table also includes each request's ``outcome``, and an ``error`` if it got no response.
    """
    responses = fetch_pages(page_requests(spark, data_dir), page_source or LiveSites())
    pages = responses.withColumnRenamed("content", "html")
    columns = [*LISTING_PAGES.names, "outcome", "error"]
    return save_table(pages.select(columns), new_scratch_path(spark, "listing-pages"))


def parse_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's raw title, link, summary and date cells from successfully fetched pages."""
    return parse_listings(listing_pages(spark, data_dir)).select(
        *PAGE_ORDER, *CELLS.names
    )


def parse_rows_by_selector(
    spark: SparkSession, data_dir: str, layout: Layout = NAVIGATION_MENU
) -> DataFrame:
    """Parse rows from web pages using ``layout``, which defaults to navigation menu entries."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    )
    return parse_rows(pages, layout).withColumn("title", clean_text("raw_title"))


def clean_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes and extra whitespace from titles and summaries, and sentence-case summaries."""
    return (
        read_table(spark, data_dir, "listing_cells")
        .withColumns(
            {"title": clean_text("raw_title"), "summary": clean_text("raw_summary")}
        )
        .select("row_id", "title", sentence_case("summary").alias("summary"))
    )


def normalize_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's date as a year-month-day string, along with its source field."""
    date_columns = [col(name) for name in ("date_attr", "date_span", "date_cell")]
    return read_table(spark, data_dir, "listing_cells").select(
        "row_id",
        extraction.date_source(*date_columns).alias("date_source"),
        extraction.extract_date_text(*date_columns).alias("date_text"),
    )


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each usable row of raw listing cells to a ten-field record."""
    cells = repartition_small_scan(read_table(spark, data_dir, "listing_cells"))
    records = extraction.cells_to_records(
        cells, read_table(spark, data_dir, "agencies")
    )
    return records.select("row_id", *RECORD_FIELDS)


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a ten-field record from each usable row on the recorded pages."""
    return extract(
        listing_pages(spark, data_dir), read_table(spark, data_dir, "agencies")
    )


def extract_from_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from pages archived as bytes, with the encoding used to decode each page."""
    files = repartition_small_scan(read_table(spark, data_dir, "page_files"))
    records = extraction.extract_from_files(
        files, read_table(spark, data_dir, "agencies")
    )
    return records.select("file_id", "row_num", "encoding", *RECORD_FIELDS)


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows rejected by extraction, each with the first applicable reason."""
    return extraction.get_rejected_rows(listing_pages(spark, data_dir)).select(
        *PAGE_ORDER, "entity", col("reject_reason").alias("reason"), "raw_title"
    )


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows found and records kept per page, with running and final totals per crawl run."""
    columns = ["page_id", "run_id", "page_num", "rows_found", "records_kept"]
    summaries = extraction.summarize_pages(listing_pages(spark, data_dir))
    return crawl_history.add_run_totals(summaries.select(columns))
