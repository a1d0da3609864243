"""The new-content gate: load a crawl only if its first pages have a date after the store's watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    max_by,
    when,
)

from lexharvest.functions.dates import lenient_timestamp
from lexharvest.operators.extraction import PAGE_ORDER
from lexharvest.primitives.relational import lookup
from lexharvest.sources.sites import requested_pages

RUN_KEY = ["run_id", "entity"]
RUN_ORDER = ("started_at", "run_id")

# Number of leading listing pages to check for new content.
PROBED_PAGES = 3

FORCED = "forced_scrape"
NEW_CONTENT = "new_content_found"
NO_NEW_CONTENT = "no_new_content"


def get_watermarks_with_counts(regulations: DataFrame) -> DataFrame:
    """Return each entity's watermark (latest publication date) as ``mark``, with ``rows_at_mark``."""
    return (
        regulations.filter(col("entity").isNotNull())
        .groupBy("entity", "created_at")
        .agg(count("created_at").alias("rows"))
        .groupBy("entity")
        .agg(
            F.max("created_at").alias("mark"),
            coalesce(max_by("rows", "created_at"), lit(0)).alias("rows_at_mark"),
        )
    )


def get_watermarks(regulations: DataFrame) -> DataFrame:
    """Return only ``entity`` and ``mark``. Omitting the row counts shuffles far less data."""
    return regulations.groupBy("entity").agg(F.max("created_at").alias("mark"))


def is_probed(num_pages: int = PROBED_PAGES) -> Column:
    """Check whether ``page_num`` is among a listing's first ``num_pages`` pages."""
    return col("page_num").between(0, num_pages - 1)


def is_after_watermark(date: Column, watermark: Column) -> Column:
    """Check whether ``date`` is non-null and strictly after the watermark, if any. Never null."""
    return date.isNotNull() & (watermark.isNull() | (date > watermark))


def content_check(watermark: Column) -> Column:
    """Return a run's gate status, based on its ``force_scrape`` and ``newest_seen`` columns."""
    has_new_content = is_after_watermark(col("newest_seen"), watermark)
    return (
        when(col("force_scrape"), FORCED)
        .when(has_new_content, NEW_CONTENT)
        .otherwise(NO_NEW_CONTENT)
    )


def add_newest_seen(runs: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``newest_seen``: the latest of the ``dates`` on the probed pages that a run requested.

    ``dates`` has ``run_id``, ``entity``, ``page_num`` and ``newest_seen``, per page or per row.
    """
    max_date_exprs = [
        F.max(when(is_probed(num_pages), col("newest_seen")))
        for num_pages in range(PROBED_PAGES + 1)
    ]
    latest_by_depth = (
        dates.filter(is_probed())
        .groupBy(RUN_KEY)
        .agg(array(*max_date_exprs).alias("_newest"))
    )
    latest_date = get("_newest", least(requested_pages(), lit(PROBED_PAGES)))
    return (
        runs.join(latest_by_depth, RUN_KEY, "left")
        .withColumn("newest_seen", latest_date)
        .drop("_newest")
    )


def check_runs_for_new_content(
    runs: DataFrame, dates: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Add ``newest_seen``, ``mark``, ``has_new_content`` and ``content_check`` to every run."""
    watermark = col("mark")
    runs_with_watermark = lookup(
        runs, get_watermarks(regulations), ["entity"], spread_by=["run_id"]
    )
    return add_newest_seen(runs_with_watermark, dates).withColumns(
        {
            "has_new_content": is_after_watermark(col("newest_seen"), watermark),
            "content_check": content_check(watermark),
        }
    )


def filter_loadable_runs(checked_runs: DataFrame) -> DataFrame:
    """Return the runs whose ``content_check`` allows loading."""
    return checked_runs.filter(col("content_check") != NO_NEW_CONTENT)


def filter_requested_records(
    runs: DataFrame, records: DataFrame, *run_columns: str
) -> DataFrame:
    """Keep the pages or records requested by one of ``runs``, adding that run's ``run_columns``."""
    page_limits = runs.select(*RUN_KEY, *run_columns, requested_pages().alias("_pages"))
    is_requested = (col("page_num") >= 0) & (col("page_num") < col("_pages"))
    id_columns = [name for name in PAGE_ORDER if name in records.columns]
    return (
        lookup(records, page_limits, RUN_KEY, "inner", id_columns)
        .filter(is_requested)
        .drop("_pages")
    )


def get_record_dates(records: DataFrame) -> DataFrame:
    """Build the ``dates`` input of ``add_newest_seen`` from extracted records, parsing leniently."""
    return records.select(
        *RUN_KEY, "page_num", lenient_timestamp("created_at").alias("newest_seen")
    )
