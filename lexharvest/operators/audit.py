"""Integrity checks on stored data, since Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when

from lexharvest.functions.text import classify_by_keyword, find_first_keyword
from lexharvest.operators.extraction import DEFAULT_EXTRACTION, ExtractionSettings
from lexharvest.primitives.relational import lookup
from lexharvest.workspace import save_table


def find_unlinked_regulations(regulations: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``regulations`` whose ``id`` is not referenced by any link."""
    linked_ids = links.select(col("regulations_id").alias("id")).distinct()
    return regulations.join(linked_ids, "id", "left_anti")


def find_integrity_violations(regulations: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per violation: the ``problem`` and the affected ``id`` and ``regulations_id``.

    Links are checked for ``orphan_link``, ``repeated_link``, ``null_parent`` and
    ``null_component``, and regulations for ``unlinked_parent``. Duplicate ids are reported as
    ``repeated_regulation_id`` or ``repeated_link_id``. The result is empty for a consistent store.
    """
    parent_id = col("regulations_id")
    component_id = col("components_id")
    join_keys = ["regulations_id", "components_id"]
    invalid_pairs = _find_invalid_pairs(regulations, links)

    def explode_violations(df: DataFrame, **checks: Column) -> DataFrame:
        violations = array_compact(
            array(*(when(condition, name) for name, condition in checks.items()))
        )
        return df.select(explode(violations).alias("problem"), "id", parent_id)

    link_violations = explode_violations(
        lookup(
            links, invalid_pairs.filter(col("uses") > 0), join_keys, spread_by=["id"]
        ),
        orphan_link=col("parents") == 0,
        null_parent=parent_id.isNull(),
        null_component=component_id.isNull(),
        repeated_link=component_id.isNotNull() & (col("id") > col("first_id")),
        # Flag every link as a candidate; unique ids are filtered out after the count below.
        repeated_link_id=lit(True),
    )
    parent_violations = explode_violations(
        invalid_pairs.withColumn("id", parent_id),
        unlinked_parent=col("uses") == 0,
        repeated_regulation_id=col("parents") > 1,
    )
    return (
        link_violations.union(parent_violations)
        .groupBy("problem", "id")
        .agg(F.min(parent_id).alias("regulations_id"), count("*").alias("rows"))
        .filter((col("problem") != "repeated_link_id") | (col("rows") > 1))
        .drop("rows")
    )


def _find_invalid_pairs(regulations: DataFrame, links: DataFrame) -> DataFrame:
    """Return the (parent, component) pairs that do not have exactly one link and one parent row.

    Each pair has its link count (``uses``), parent row count (``parents``) and lowest link id
    (``first_id``). The result is materialized because it is normally small enough to join to the
    links without another shuffle.
    """
    parent_counts = regulations.groupBy(col("id").alias("regulations_id")).agg(
        count("*").alias("parents")
    )
    link_counts = (
        links.filter(col("regulations_id").isNotNull())
        .groupBy("regulations_id", "components_id")
        .agg(F.min("id").alias("first_id"), count("*").alias("uses"))
    )
    joined = link_counts.join(parent_counts, "regulations_id", "full").fillna(
        0, ["uses", "parents"]
    )
    return save_table(joined.filter((col("uses") != 1) | (col("parents") != 1)))


def reclassify(
    regulations: DataFrame, settings: ExtractionSettings = DEFAULT_EXTRACTION
) -> DataFrame:
    """Recompute each type code from title keywords and flag if the stored one ``differs``."""
    return regulations.select(
        "id",
        find_first_keyword("title", settings.type_keywords).alias("matched_keyword"),
        classify_by_keyword(
            "title", settings.type_keywords, settings.default_rtype_id
        ).alias("rtype_id"),
        col("rtype_id").alias("stored_rtype_id"),
    ).withColumn("differs", ~col("rtype_id").eqNullSafe(col("stored_rtype_id")))
