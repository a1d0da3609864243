"""Shared inputs for the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexharvest.operators.extraction import extract_records
from lexharvest.operators.validation import validate
from lexharvest.rules import load_rules
from lexharvest.sinks.store import Store, parquet_store
from lexharvest.sources.sites import plan_requests
from lexharvest.sources.tables import read_table, repartition_small_scan
from lexharvest.workspace import new_scratch_path

RECORD_ORDER = ("record_id",)


def page_requests(
    spark: SparkSession, data_dir: str, max_pages: int | None = None
) -> DataFrame:
    """Build the page requests for each crawl run, optionally capped at ``max_pages`` per run."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return plan_requests(runs, read_table(spark, data_dir, "agencies"), max_pages)


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded pages, repartitioning if needed so that parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "listing_pages"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unvalidated records from the recorded pages."""
    return extract_records(
        listing_pages(spark, data_dir), read_table(spark, data_dir, "agencies")
    )


def scraped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped batch, repartitioning if needed so that validation uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "scraped_records"))


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped records that pass the default validation rules."""
    return validate(scraped_records(spark, data_dir), load_rules())


def stored_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the regulations and their component links."""
    table_names = ("regulations", "regulations_component")
    regulations, links = (read_table(spark, data_dir, name) for name in table_names)
    return regulations, links


def create_working_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch copy of the data directory's store for a job to append to."""
    return parquet_store(spark, new_scratch_path(spark, "store"), copy_of=data_dir)
