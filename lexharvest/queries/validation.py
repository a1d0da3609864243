"""Queries for record validation, validation metrics and diagnostics."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexharvest.functions.dates import lenient_timestamp, strict_timestamp, wall_clock
from lexharvest.operators import validation
from lexharvest.operators.documents import NATURAL_KEY, get_stored_keys, with_stored_id
from lexharvest.plans.batches import quarantine_invalid, validate_batch
from lexharvest.queries.inputs import RECORD_ORDER, scraped_records
from lexharvest.rules import allow_url_characters, load_rules, iter_rule_set_groups
from lexharvest.schemas import RECORD_FIELDS
from lexharvest.sinks.store import ParquetTable
from lexharvest.sources.handoffs import unpack_handoffs
from lexharvest.sources.tables import read_table, repartition_small_scan
from lexharvest.workspace import new_scratch_path


def conform_handoff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from parseable JSON messages, conformed to the ten fields as strings."""
    messages_df = repartition_small_scan(
        read_table(spark, data_dir, "handoff_payloads")
    )
    return unpack_handoffs(messages_df.drop("sent_at"))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields of every scraped record, setting invalid values to null."""
    typed_df = validation.coerce(scraped_records(spark, data_dir), load_rules())
    return typed_df.select("record_id", *RECORD_FIELDS)


def validate_records(
    spark: SparkSession, data_dir: str, rule_file: str | None = None
) -> DataFrame:
    """Validate scraped records against a rule file, log metrics and return typed valid records."""
    records_df = scraped_records(spark, data_dir)
    return validate_batch(records_df, load_rules(rule_file), RECORD_ORDER).records


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid value count per field, with the input, valid and dropped row totals."""
    return validation.compute_validation_metrics(
        scraped_records(spark, data_dir), load_rules()
    )


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records, quarantine the rejected values and return the quarantined rows."""
    _, quarantine_df = quarantine_invalid(
        scraped_records(spark, data_dir),
        load_rules(),
        keep=["record_id", "batch_id"],
        folder=new_scratch_path(spark, "validation"),
    )
    return quarantine_df.select(
        "record_id", "field_name", "batch_id", "problem", "raw_value", "row_dropped"
    )


def validate_by_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for the scraped records under each rule set in the rule table."""
    records_df = scraped_records(spark, data_dir).select(*RECORD_FIELDS)
    schema = validation.compute_metrics_by_rule_set(records_df, {}).schema
    metrics_table = ParquetTable(spark, new_scratch_path(spark, "rule-metrics"), schema)
    for rule_sets in iter_rule_set_groups(
        read_table(spark, data_dir, "validation_rules")
    ):
        metrics_table.append(
            validation.compute_metrics_by_rule_set(records_df, rule_sets)
        )
    return metrics_table.read()


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    current: str = "default",
    candidates: tuple[str, ...] = ("strict", "lenient"),
) -> DataFrame:
    """Return the records newly dropped or kept by each candidate relative to the current rules."""
    rules_df = read_table(spark, data_dir, "validation_rules")
    selected_rules_df = rules_df.filter(col("rule_set").isin(current, *candidates))
    rule_sets = ChainMap(*iter_rule_set_groups(selected_rules_df))
    impact_df = validation.compute_rule_change_impact(
        scraped_records(spark, data_dir),
        rule_sets.get(current, ()),
        {name: rule_sets.get(name, ()) for name in candidates},
        keep=["record_id", "entity"],
        fields=RECORD_FIELDS,
    )
    return impact_df.select(
        "rule_set", "record_id", "entity", "effect", "deciding_fields"
    ).distinct()


def revalidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows the default rules would drop, with their invalid and missing fields."""
    dropped_df = validation.get_dropped_records(
        read_table(spark, data_dir, "regulations"), load_rules()
    )
    return dropped_df.select("id", "entity", "invalid_fields", "missing_fields")


def recover_encoded_links(
    spark: SparkSession, data_dir: str, allow: str = "%"
) -> DataFrame:
    """Return the records dropped only because their URL contains a character in ``allow``."""
    rules = load_rules()
    recovered_df = validation.get_recovered_records(
        scraped_records(spark, data_dir), rules, allow_url_characters(rules, allow)
    )
    stored_keys_df = get_stored_keys(read_table(spark, data_dir, "regulations"))
    return with_stored_id(recovered_df, stored_keys_df, RECORD_ORDER).select(
        "record_id", *NATURAL_KEY, col("stored_id").isNotNull().alias("already_stored")
    )


def lenient_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication date with the strict, lenient and wall-clock parsers."""
    return read_table(spark, data_dir, "scraped_records").select(
        "record_id",
        strict_timestamp("created_at").alias("strict_ts"),
        lenient_timestamp("created_at").alias("lenient_ts"),
        wall_clock("created_at").alias("wall_clock"),
    )
