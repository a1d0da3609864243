"""Store audits and maintenance. Write jobs run on a copy of the store and read the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lexharvest.operators import audit, lineage
from lexharvest.operators.reports import with_components
from lexharvest.plans import maintenance
from lexharvest.plans.batches import validate_batch
from lexharvest.queries.inputs import (
    scraped_records,
    stored_tables,
    create_working_store,
)
from lexharvest.rules import load_rules
from lexharvest.sinks.store import parquet_store
from lexharvest.sources.tables import read_table
from lexharvest.workspace import new_scratch_path


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned, incomplete and duplicate links, unlinked regulations and duplicate ids."""
    return audit.find_integrity_violations(*stored_tables(spark, data_dir))


def reclassify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored type code with the code that the keyword rules derive from the title."""
    return audit.reclassify(read_table(spark, data_dir, "regulations"))


def document_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored rows that represent the same document across title and URL changes."""
    return lineage.cluster_duplicate_documents(
        read_table(spark, data_dir, "regulations")
    )


def amendment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regulation with the regulation it amends and the root of its amendment chain."""
    return lineage.resolve_amendment_chains(read_table(spark, data_dir, "regulations"))


def repair_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every unlinked regulation to the default component and return the added links."""
    added_links = maintenance.repair_links(create_working_store(spark, data_dir))
    return added_links.read_back().withColumnRenamed("id", "link_id")


def compact_stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store by natural key and return the retained regulations with their links."""
    output_dir = new_scratch_path(spark, "store")
    duplicates_df = maintenance.compact(parquet_store(spark, data_dir), output_dir)
    duplicate_counts_df = duplicates_df.groupBy(col("survivor_id").alias("id")).agg(
        count("*").alias("copies_removed")
    )
    return (
        with_components(*stored_tables(spark, output_dir))
        .join(duplicate_counts_df, "id", "left")
        .fillna({"copies_removed": 0})
        .select(
            "id", "entity", "title", "copies_removed", "link_count", "component_ids"
        )
    )


def upsert_changed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch, updating changed summaries, and return each row with its merge action."""
    order_by = ["received_at", "record_id"]
    batch = validate_batch(scraped_records(spark, data_dir), load_rules(), order_by)
    output_dir = new_scratch_path(spark, "store")
    actions_df = maintenance.merge_summaries(
        batch, parquet_store(spark, data_dir), output_dir
    )
    return (
        read_table(spark, output_dir, "regulations")
        .join(actions_df, "id", "left")
        .fillna({"merge_action": "unchanged"})
        .select("id", "merge_action", "entity", "title", "summary", "update_at")
    )
