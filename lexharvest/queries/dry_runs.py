"""Dry runs that preview loading the scraped batch without writing to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexharvest.operators import outcomes
from lexharvest.operators.catalog import Feed, merge_feeds
from lexharvest.operators.documents import (
    NATURAL_KEY,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.extraction import PAGE_ORDER
from lexharvest.operators.limits import find_limit_violations
from lexharvest.queries.extraction import cells_to_records
from lexharvest.queries.inputs import (
    RECORD_ORDER,
    page_records,
    scraped_records,
    valid_records,
)
from lexharvest.queries.validation import conform_handoff_records
from lexharvest.rules import load_rules
from lexharvest.schemas import RECORD_FIELDS
from lexharvest.sources.handoffs import HANDOFF_ORDER
from lexharvest.sources.tables import read_table
from lexharvest.workspace import checkpoint

# Non-key fields whose column limits determine whether a record can be inserted.
_BOUNDED_FIELDS = ("gtype", "rtype_id", "classification_id")


def _compare_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    records = valid_records(spark, data_dir).select(
        *RECORD_ORDER, *NATURAL_KEY, *_BOUNDED_FIELDS
    )
    stored_keys = get_stored_keys(read_table(spark, data_dir, "regulations"))
    return aggregate_by_document(records, RECORD_ORDER, stored_keys)


def _label_outcomes(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    records = valid_records(spark, data_dir).select(
        *RECORD_ORDER, *NATURAL_KEY, *fields
    )
    regulations = read_table(spark, data_dir, "regulations")
    return outcomes.label_outcomes(records, regulations, RECORD_ORDER)


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid record's natural key as a stored duplicate, a batch duplicate or new."""
    return _label_outcomes(spark, data_dir)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each entity's first three stored duplicates and first ten new records, truncated."""
    return outcomes.preview(_label_outcomes(spark, data_dir, "summary"), RECORD_ORDER)


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate records per entity, and report whether its load would succeed."""
    regulations = read_table(spark, data_dir, "regulations")
    return outcomes.compute_load_stats(_compare_documents(spark, data_dir), regulations)


def inserted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each entity's insertable rows by ``gtype`` and by their five most frequent dates."""
    return outcomes.profile(
        outcomes.insertable(checkpoint(_compare_documents(spark, data_dir)))
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid records by natural key, keeping the first with the key's row count."""
    columns = [*RECORD_ORDER, *RECORD_FIELDS]
    documents = aggregate_by_document(
        valid_records(spark, data_dir).select(columns), RECORD_ORDER
    )
    return documents.select(*columns, "copies")


def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in valid records that exceed the store's column length or range limits."""
    violations = find_limit_violations(
        valid_records(spark, data_dir), ["record_id", "entity"]
    )
    return violations.select(
        "record_id", "column_name", "entity", "measured"
    ).distinct()


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge documents from pages, cells, record batches and JSON messages into one catalog."""
    feeds = [
        Feed("pages", page_records(spark, data_dir), PAGE_ORDER),
        Feed("cells", cells_to_records(spark, data_dir), ["row_id"]),
        Feed("records", scraped_records(spark, data_dir), RECORD_ORDER),
        Feed("handoffs", conform_handoff_records(spark, data_dir), HANDOFF_ORDER),
    ]
    return merge_feeds(feeds, read_table(spark, data_dir, "regulations"), load_rules())
