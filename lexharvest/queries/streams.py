"""Streaming jobs, backfilled from the tables in a data directory. Each returns its final result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lexharvest.operators.documents import NATURAL_KEY
from lexharvest.operators.validation import unpivot_field_metrics
from lexharvest.queries.inputs import create_working_store
from lexharvest.rules import load_rules
from lexharvest.sinks.store import Store, parquet_store
from lexharvest.sources.tables import read_table
from lexharvest.streaming import loading, monitors
from lexharvest.streaming.backfill import Backfill


def _get_added_regulations(store: Store, original_store: Store) -> DataFrame:
    """Return the regulations added to a copy of ``original_store``, with their new link counts."""
    link_stats_df = (
        store.links.read(after=original_store.links.last_id())
        .groupBy(col("regulations_id").alias("id"))
        .agg(
            count("*").alias("link_count"),
            F.min("components_id").alias("components_id"),
        )
    )
    regulations_df = store.regulations.read(after=original_store.regulations.last_id())
    return regulations_df.join(link_stats_df, "id", "left").fillna({"link_count": 0})


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of listing pages and return the inserted regulations with their links."""
    backfill = Backfill(spark)
    store = create_working_store(spark, data_dir)
    pages_df = backfill.stream_of(data_dir, "listing_pages")
    agencies_df = read_table(spark, data_dir, "agencies")
    backfill.run(
        partial(loading.ingest_pages, pages_df, agencies_df, load_rules(), store)
    )
    return _get_added_regulations(store, parquet_store(spark, data_dir)).select(
        *NATURAL_KEY,
        "id",
        "rtype_id",
        "summary",
        "update_at",
        "link_count",
        "components_id",
    )


def stream_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of extracted records and return insert statistics per entity."""
    backfill = Backfill(spark)
    store = create_working_store(spark, data_dir)
    records_df = backfill.stream_of(data_dir, "scraped_records")
    quarantine_path = f"{backfill.folder}/quarantine"
    backfill.run(
        partial(loading.load_records, records_df, load_rules(), store, quarantine_path)
    )

    added_df = _get_added_regulations(store, parquet_store(spark, data_dir))
    insert_stats_df = added_df.groupBy("entity").agg(
        count("*").alias("inserted"),
        F.sum("link_count").alias("links_added"),
        F.min("created_at").alias("first_date"),
        F.max("created_at").alias("last_date"),
    )
    totals_df = (
        store.regulations.read().groupBy("entity").agg(count("*").alias("stored_rows"))
    )
    return insert_stats_df.join(totals_df, "entity").select(
        "entity", "inserted", "links_added", "stored_rows", "first_date", "last_date"
    )


def stream_validate_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of JSON messages and emit each valid record exactly once."""
    backfill = Backfill(spark)
    messages_df = backfill.stream_of(data_dir, "handoff_payloads")
    output_table = loading.valid_records_table(spark, f"{backfill.folder}/valid")
    backfill.run(
        partial(loading.validate_handoffs, messages_df, load_rules(), output_table)
    )
    return output_table.read()


def stream_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain validation metrics per day and field over a stream of records."""
    backfill, rules = Backfill(spark), load_rules()
    records_df = backfill.stream_of(data_dir, "scraped_records")
    monitor = monitors.daily_validation_counts(
        records_df, rules, f"{backfill.folder}/counts"
    )
    backfill.run(monitor.start)
    return unpivot_field_metrics(monitor.current(), rules, monitor.keys)


def stream_new_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track, per entity, incoming first pages with content newer than the stored regulations."""
    backfill = Backfill(spark)
    pages_df = backfill.stream_of(data_dir, "listing_pages")
    regulations_df = read_table(spark, data_dir, "regulations")
    monitor = monitors.detect_new_content_per_entity(
        pages_df, regulations_df, f"{backfill.folder}/news"
    )
    backfill.run(monitor.start)
    return monitor.current()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming crawl requests to fetched pages and report which pages need refetching."""
    backfill = Backfill(spark)
    runs_df = backfill.stream_of(data_dir, "crawl_runs")
    pages_df = backfill.stream_of(data_dir, "listing_pages")
    monitor = monitors.pages_per_run(runs_df, pages_df, f"{backfill.folder}/fetched")
    backfill.run(monitor.start)
    return monitors.run_progress(monitor.current())
