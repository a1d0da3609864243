"""Streaming aggregations that monitor data quality, new content and crawl progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    sequence,
    size,
    when,
)

from lexharvest.operators import gate
from lexharvest.operators.extraction import (
    DEFAULT_EXTRACTION,
    ExtractionSettings,
    summarize_pages,
)
from lexharvest.operators.validation import count_validation_results
from lexharvest.primitives.relational import lookup_salted
from lexharvest.rules import RuleSet
from lexharvest.sources.listings import is_successful_page
from lexharvest.sources.sites import SCHEDULED_MAX_PAGES, planned_pages
from lexharvest.streaming.folders import RunningTotals
from lexharvest.workspace import save_table


def daily_validation_counts(
    records: DataFrame, rules: RuleSet, path: str
) -> RunningTotals:
    """Count validation results per ``received_day`` for a stream of ``scraped_records``."""
    dated_df = records.withColumn("received_day", col("received_at").cast("date"))
    return RunningTotals(
        count_validation_results(dated_df, rules, ["received_day"]),
        ("received_day",),
        path,
    )


def detect_new_content_per_entity(
    pages: DataFrame,
    regulations: DataFrame,
    path: str,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> RunningTotals:
    """Track whether each entity's probed pages have content newer than ``regulations``."""
    # Materialize the watermarks once to avoid rescanning the store in every micro-batch.
    watermarks = save_table(gate.get_watermarks(regulations))
    has_new_content = gate.is_after_watermark(col("newest_seen"), col("mark"))
    summaries = summarize_pages(pages.filter(gate.is_probed()), settings)
    totals = (
        lookup_salted(summaries, watermarks, ["entity"], spread_by=["page_id"])
        .groupBy("entity")
        .agg(
            count("*").alias("probed_pages"),
            F.max("mark").alias("mark"),
            F.max("newest_seen").alias("newest_seen"),
            count_if(has_new_content).alias("pages_with_news"),
            F.min(when(has_new_content, col("fetched_at"))).alias("first_news_at"),
        )
    )
    return RunningTotals(totals, ("entity",), path)


def pages_per_run(runs: DataFrame, pages: DataFrame, path: str) -> RunningTotals:
    """Track ``planned_pages`` and a bitmask of successfully ``fetched`` pages per scheduled run.

    A stream-stream join would have to buffer every page until its run arrives. A union followed
    by one aggregation handles either arrival order and keeps only two numbers of state per run.
    """
    run_plans = runs.select(
        *gate.RUN_KEY, planned_pages(SCHEDULED_MAX_PAGES).alias("planned_pages")
    )
    successful_pages = pages.filter(
        is_successful_page() & gate.is_probed(SCHEDULED_MAX_PAGES)
    )
    page_bits = successful_pages.select(
        *gate.RUN_KEY, expr("shiftleft(1L, page_num)").alias("fetched")
    )
    totals = (
        run_plans.unionByName(page_bits, allowMissingColumns=True)
        .groupBy(gate.RUN_KEY)
        .agg(
            F.max("planned_pages").alias("planned_pages"),
            bit_or("fetched").alias("fetched"),
        )
    )
    return RunningTotals(totals, tuple(gate.RUN_KEY), path)


def run_progress(totals: DataFrame) -> DataFrame:
    """Report the missing pages of each known run from the current ``pages_per_run`` totals."""
    planned = col("planned_pages")
    fetched_mask = coalesce("fetched", lit(0))
    missing = F.filter(
        sequence(lit(0), planned - 1), lambda page: getbit(fetched_mask, page) == 0
    )
    return totals.filter(planned.isNotNull()).select(
        *gate.RUN_KEY,
        planned,
        (planned - size(missing)).alias("good_pages"),
        array_join(missing.cast("array<string>"), ",").alias("missing_pages"),
        (size(missing) == 0).alias("is_complete"),
    )
