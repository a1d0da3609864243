"""Dry-run analysis of loading a batch of valid records, without writing to the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    when,
)

from lexharvest.functions.dates import format_timestamp
from lexharvest.functions.text import abbreviate
from lexharvest.operators.documents import (
    NATURAL_KEY,
    display_key,
    normalize_key,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.limits import is_oversize
from lexharvest.operators.reports import NO_SUMMARY
from lexharvest.primitives.ordering import top_n_per_group
from lexharvest.primitives.relational import collect_distinct_if_few, lookup
from lexharvest.workspace import checkpoint

NEW = "new"
STORED_DUPLICATE = "stored_duplicate"
BATCH_DUPLICATE = "batch_duplicate"
REFUSED = "refused"


def label_outcomes(
    records: DataFrame, regulations: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add each record's ``outcome`` and the lowest ``stored_id`` for its natural key.

    For each key not yet stored, only the first record by ``order_by`` is labeled ``new``, even if
    it has exact duplicates. Ties are broken by a row id, which is checkpointed to keep it stable.
    """
    keyed_df = checkpoint(
        normalize_key(records).withColumn("_row", monotonically_increasing_id())
    )
    sort_cols = [*order_by, "_row"]
    documents = aggregate_by_document(
        keyed_df.select(*NATURAL_KEY, *sort_cols),
        sort_cols,
        get_stored_keys(regulations),
    )
    first_rows_df = documents.select(
        *NATURAL_KEY, "stored_id", col("_row").alias("_first_row")
    )
    outcome = (
        when(col("stored_id").isNotNull(), STORED_DUPLICATE)
        .when(col("_row") == col("_first_row"), NEW)
        .otherwise(BATCH_DUPLICATE)
    )
    joined_df = lookup(keyed_df, first_rows_df, NATURAL_KEY, spread_by=["_row"])
    return joined_df.select(*records.columns, outcome.alias("outcome"), "stored_id")


def insertable(documents: DataFrame) -> DataFrame:
    """Return the new documents, excluding every entity that has an oversize new document.

    ``documents`` is the output of ``aggregate_by_document``. It is read more than once, so it
    should be checkpointed. When few entities are rejected, as is usual, a filter replaces the
    anti join.
    """
    new_df = documents.filter(col("stored_id").isNull())
    rejected_df = new_df.filter(is_oversize()).select("entity")
    if (rejected_entities := collect_distinct_if_few(rejected_df, "entity")) is None:
        return lookup(
            new_df,
            rejected_df.distinct(),
            ["entity"],
            "left_anti",
            spread_by=NATURAL_KEY,
        )
    return new_df.filter(
        col("entity").isNull() | ~col("entity").isin(rejected_entities)
    )


def compute_load_stats(documents: DataFrame, regulations: DataFrame) -> DataFrame:
    """Compute per-entity load statistics from the output of ``aggregate_by_document``.

    ``status`` is ``loaded``, ``nothing_new``, or ``refused`` if a new record is oversize.
    """
    is_new = col("stored_id").isNull()
    record_count = col("copies")
    stats_df = documents.groupBy("entity").agg(
        F.sum(record_count).alias("processed"),
        F.sum(when(is_new, 0).otherwise(record_count)).alias("stored_duplicates"),
        F.sum(when(is_new, record_count - 1).otherwise(0)).alias("batch_duplicates"),
        count_if(is_new).alias("new_records"),
        bool_or(is_new & is_oversize()).alias("_refused"),
    )
    existing_counts_df = regulations.groupBy("entity").agg(count("*").alias("existing"))
    status = when(col("_refused"), REFUSED).when(col("new_records") > 0, "loaded")
    return lookup(stats_df, existing_counts_df, ["entity"]).select(
        "entity",
        "processed",
        coalesce("existing", lit(0)).alias("existing"),
        "stored_duplicates",
        "batch_duplicates",
        "new_records",
        when(col("_refused"), 0).otherwise(col("new_records")).alias("inserted"),
        status.otherwise("nothing_new").alias("status"),
    )


def preview(
    outcomes: DataFrame,
    order_by: Sequence[str],
    max_duplicates: int = 3,
    max_new: int = 10,
) -> DataFrame:
    """Return each entity's first stored duplicates and new records, truncated for display."""
    is_new = col("outcome") == NEW
    filtered_df = outcomes.filter(col("outcome") != BATCH_DUPLICATE)
    ranked_df = top_n_per_group(
        filtered_df, ["entity", "outcome"], order_by, max(max_duplicates, max_new)
    )
    return ranked_df.filter(
        col("place") <= when(is_new, max_new).otherwise(max_duplicates)
    ).select(
        "entity",
        "outcome",
        "place",
        *order_by,
        display_key().alias("display_key"),
        abbreviate("title", when(is_new, 60).otherwise(50)).alias("short_title"),
        abbreviate("external_link", 50).alias("short_link"),
        coalesce(abbreviate("summary", 80), lit(NO_SUMMARY)).alias("short_summary"),
    )


def profile(regulations: DataFrame, top_dates: int = 5) -> DataFrame:
    """Count each entity's rows by ``gtype`` and by its most frequent ``created_at`` values."""

    def rank_facet_values(facet: str, value: Column, limit: int | None) -> DataFrame:
        counts_df = (
            regulations.filter(col(facet).isNotNull())
            .groupBy("entity", value.alias("facet_value"))
            .agg(count("*").alias("row_count"))
        )
        order_by = [desc("row_count"), "facet_value"]
        return top_n_per_group(counts_df, ["entity"], order_by, limit).select(
            "entity", lit(facet).alias("facet"), "place", "facet_value", "row_count"
        )

    date_counts_df = rank_facet_values(
        "created_at", format_timestamp(col("created_at")), top_dates
    )
    return rank_facet_values("gtype", col("gtype"), None).unionByName(date_counts_df)
