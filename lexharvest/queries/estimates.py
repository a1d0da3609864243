"""Approximate queries and machine learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexharvest.operators import estimates, learning, topics
from lexharvest.queries.inputs import stored_tables, valid_records
from lexharvest.rules import load_rules
from lexharvest.sources.tables import read_table, repartition_small_scan

# Models are trained on documents published before this date and evaluated on the later ones.
HOLDOUT_START_DATE = "2024-01-01"


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct document count in the store, the batch and both, per entity."""
    regulations = read_table(spark, data_dir, "regulations")
    return estimates.estimate_distinct_documents(
        valid_records(spark, data_dir), regulations
    )


def approx_known_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify valid records that may already be stored, using a Bloom filter of stored keys."""
    bloom_filter = estimates.KeyBloomFilter.of(
        read_table(spark, data_dir, "regulations")
    )
    return bloom_filter.screen(valid_records(spark, data_dir), "record_id", "entity")


def approx_discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from publication to scraping, per entity."""
    return estimates.estimate_discovery_lag(read_table(spark, data_dir, "regulations"))


def approx_frequent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent publication dates among valid records, with estimated counts."""
    return estimates.find_frequent_dates(valid_records(spark, data_dir))


def sampled_validation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's rate of invalid values from a 10% random sample of the batch."""
    records = read_table(spark, data_dir, "scraped_records")
    records_with_metadata = records.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    row_id_columns = ["record_id", "file_name", "row_index"]
    return estimates.estimate_invalid_rates(
        records_with_metadata, load_rules(), row_id_columns
    )


def learn_document_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's type code from its summary, to cross-check the keyword rules."""
    regulations = repartition_small_scan(read_table(spark, data_dir, "regulations"))
    return learning.predict_document_types(regulations, HOLDOUT_START_DATE)


def learn_component_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's subject from its summary, training on editor-assigned links."""
    regulations, links = stored_tables(spark, data_dir)
    return learning.suggest_subjects(
        repartition_small_scan(regulations), links, HOLDOUT_START_DATE
    )


def summary_topics(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Discover topics in unlabelled summaries, as candidates for classification codes."""
    return topics.discover_topics(
        repartition_small_scan(read_table(spark, data_dir, "regulations")), count
    )
