"""Data quality checks for documents that are lost or duplicated without any job failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lexharvest.operators import blind_spots
from lexharvest.queries.inputs import page_requests, valid_records
from lexharvest.sources.handoffs import find_unreadable_messages
from lexharvest.sources.sites import RecordedPageSource, fetch_pages
from lexharvest.sources.tables import read_table, repartition_small_scan


def site_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many planned page requests failed and the last successful fetch, per entity."""
    page_source = RecordedPageSource(read_table(spark, data_dir, "listing_pages"))
    responses = fetch_pages(
        page_requests(spark, data_dir), page_source, read=lambda _: lit(None)
    )
    return blind_spots.summarize_site_health(responses)


def unreadable_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed JSON messages that yield no records and must be resent."""
    return find_unreadable_messages(
        repartition_small_scan(read_table(spark, data_dir, "handoff_payloads"))
    ).distinct()


def jammed_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities whose new-content check is blocked by a future-dated watermark."""
    return blind_spots.find_future_dated_watermarks(
        read_table(spark, data_dir, "regulations")
    )


def misspelt_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batch's unknown entities, each with its likely agency and duplicate count."""
    return blind_spots.find_unknown_entities(
        valid_records(spark, data_dir),
        read_table(spark, data_dir, "agencies"),
        read_table(spark, data_dir, "regulations"),
    )


def numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the serial numbers of stored titles, per entity and year."""
    return blind_spots.find_numbering_gaps(read_table(spark, data_dir, "regulations"))


def dangling_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that stored summaries cite as amended but are missing from the store."""
    return blind_spots.find_dangling_citations(
        read_table(spark, data_dir, "regulations")
    )
