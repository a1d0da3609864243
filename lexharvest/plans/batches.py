"""The validation stage: turns raw records into a persisted batch that is ready to load."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, create_map, lit

from lexharvest.operators.limits import is_oversize, oversize_columns
from lexharvest.operators.validation import (
    ValidationResult,
    get_validation_errors,
    validate,
)
from lexharvest.primitives.relational import filter_without_pushdown
from lexharvest.rules import RuleSet
from lexharvest.schemas import RECORD, RECORD_FIELDS, conform_to_schema
from lexharvest.sinks.store import ParquetTable
from lexharvest.workspace import checkpoint, checkpoint_and_count, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationMetrics:
    """Validation counts for a batch. A record can count as invalid under several fields."""

    total_input_rows: int
    total_valid_rows: int
    invalid_by_field: dict[str, int]

    @property
    def total_dropped_rows(self) -> int:
        return self.total_input_rows - self.total_valid_rows


@dataclass(frozen=True)
class Batch:
    """Validated, typed records in durable storage.

    Attributes:
        order: the columns that identify a record and define the record order.
    """

    records: DataFrame
    order: tuple[str, ...]
    metrics: ValidationMetrics

    def save(self, folder: str) -> None:
        """Write the records, then the metrics, which act as the batch's completion marker."""
        save_table(self.records, f"{folder}/records")
        invalid_counts = self.metrics.invalid_by_field
        self.records.sparkSession.range(1, numPartitions=1).select(
            lit(list(self.order)).alias("order"),
            lit(self.metrics.total_input_rows).cast("bigint").alias("total_input_rows"),
            lit(self.metrics.total_valid_rows).cast("bigint").alias("total_valid_rows"),
            create_map(*[lit(item) for pair in invalid_counts.items() for item in pair])
            .cast("map<string, bigint>")
            .alias("invalid_by_field"),
        ).write.parquet(f"{folder}/metrics")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Batch:
        """Read a batch written by ``save``, possibly from another Spark application."""
        metadata = spark.read.parquet(f"{folder}/metrics").first().asDict()
        order_by = tuple(metadata.pop("order"))
        return cls(
            spark.read.parquet(f"{folder}/records"),
            order_by,
            ValidationMetrics(**metadata),
        )


def filter_by_entity(records: DataFrame, entity: str | None) -> DataFrame:
    """Filter to one entity. Matching is case- and whitespace-sensitive, and null never matches."""
    return records.filter(col("entity") == lit(entity))


def validate_batch(
    records: DataFrame, rules: RuleSet, order_by: Sequence[str]
) -> Batch:
    """Validate ``records``, collect metrics and checkpoint the valid records in a single pass.

    Columns other than ``order_by`` and the ten record fields are dropped.
    """
    validation = ValidationResult(records, rules)
    observation = Observation()
    observed_df = validation.rows.observe(observation, *validation.counters())
    valid_df = validation.typed(
        filter_without_pushdown(observed_df, validation.is_valid())
    )
    checkpointed_df = checkpoint(conform_to_schema(valid_df, RECORD, *order_by))
    counts = observation.get
    fields = [rule.field for rule in validation.checks]
    metrics = ValidationMetrics(
        counts["total_input_rows"],
        counts["total_valid_rows"],
        dict(zip(fields, counts["invalid_counts"], strict=True)),
    )
    log.info(
        "validated %d records: %d valid, %d dropped; invalid values by field: %s",
        metrics.total_input_rows,
        metrics.total_valid_rows,
        metrics.total_dropped_rows,
        metrics.invalid_by_field,
    )
    return Batch(checkpointed_df, tuple(order_by), metrics)


def quarantine_invalid(
    records: DataFrame, rules: RuleSet, keep: Sequence[str], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records and validation errors to separate tables, and return both.

    The ``keep`` columns identify a record in the quarantine table, which is deduplicated.
    """
    errors_df = save_table(
        get_validation_errors(records, rules, keep).distinct(), f"{folder}/quarantine"
    )
    return save_table(validate(records, rules), f"{folder}/valid"), errors_df


def quarantine_oversize(batch: Batch, path: str) -> Batch:
    """Quarantine records that exceed the store's size limits at ``path``, and return the rest.

    A single oversize record would otherwise block the load for its whole entity. Records are
    written untruncated, with their ``oversize_columns``. Replaying a batch is idempotent.
    """
    oversize_df = (
        batch.records.filter(is_oversize())
        .select(
            *batch.order, *RECORD_FIELDS, oversize_columns().alias("oversize_columns")
        )
        .distinct()
    )
    quarantine = ParquetTable(oversize_df.sparkSession, path, oversize_df.schema)
    new_oversize_df = oversize_df.join(
        quarantine.read(), list(batch.order), "left_anti"
    )
    checkpointed_df, row_count = checkpoint_and_count(new_oversize_df)
    if row_count:
        quarantine.append(checkpointed_df)
        log.info("set %d oversize records aside in %s", row_count, path)
    return replace(batch, records=batch.records.filter(~is_oversize()))
