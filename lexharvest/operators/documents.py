"""Group records into documents by natural key and match them against the store.

The natural key is the entity, the stripped title, the publication timestamp and the link, with
a null link treated as ''. Keys are compared column by column using null-safe equality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
)

from lexharvest.functions.dates import format_timestamp
from lexharvest.functions.text import strip
from lexharvest.primitives.relational import lookup
from lexharvest.workspace import checkpoint

NATURAL_KEY = ("entity", "title", "created_at", "external_link")


def normalize_key(records: DataFrame) -> DataFrame:
    """Normalize the natural key columns for comparison and storage."""
    link = coalesce("external_link", lit(""))
    return records.withColumns({"title": strip("title"), "external_link": link})


def key_hash(salt: int = 0, parts: Sequence[str] = NATURAL_KEY) -> Column:
    """Return a 64-bit hash of a normalized key, or of the key columns in ``parts``.

    Spark's hash skips nulls, so a null indicator for each column is hashed too.
    """
    return xxhash64(lit(salt), *parts, *map(isnull, parts))


def display_key() -> Column:
    """Concatenate title, date and link. For display only: different keys can give the same string."""
    parts = [col("title"), format_timestamp(col("created_at")), col("external_link")]
    return array_join(array(*parts), "|", "")


def get_stored_keys(regulations: DataFrame) -> DataFrame:
    """Return the normalized key and ``stored_id`` of every stored row."""
    return normalize_key(regulations.select(*NATURAL_KEY, col("id").alias("stored_id")))


def aggregate_by_document(
    records: DataFrame,
    order_by: Sequence[str] = (),
    stored: DataFrame | None = None,
    pick: Callable[[str], Column] = F.min,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate ``records`` to one row per natural key, with the record count in ``copies``.

    Records and stored keys are unioned and aggregated instead of joined. This needs one shuffle,
    and partial aggregation reduces each key to one row per task, so hot keys do not cause skew.

    Args:
        order_by: if given, also return all other columns of the key's first record in this
            order, or its last if ``pick`` is ``F.max``. The values all come from the same record.
        stored: output of ``get_stored_keys``. If given, add the key's lowest ``stored_id``, or null.
        aggregates: additional aggregates over the key's records. They must ignore rows whose
            non-key columns are null, since stored keys are unioned in as such rows.
    """
    rows = normalize_key(records).withColumn("_in_batch", lit(True))
    agg_exprs = {"copies": count("_in_batch"), **aggregates}
    output_columns = [*NATURAL_KEY, *agg_exprs]
    if order_by:
        other_columns = [
            name for name in records.columns if name not in (*NATURAL_KEY, *order_by)
        ]
        rows = rows.withColumn("_record", struct(*order_by, *other_columns))
        agg_exprs["_picked"] = pick("_record")
        output_columns.append("_picked.*")
    if stored is not None:
        rows = rows.unionByName(stored, allowMissingColumns=True)
        agg_exprs["stored_id"] = F.min("stored_id")
        output_columns.append("stored_id")
    # Picking a record sorts each task's rows by the grouping columns before the shuffle. In this
    # order adjacent rows share most of their key and compress well, and comparisons are mostly numeric.
    entity_hash = key_hash(parts=["entity"]).alias("_hash")
    return (
        rows.groupBy(entity_hash, "created_at", "title", "external_link", "entity")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .filter(col("copies") > 0)
        .select(*output_columns)
    )


def with_stored_id(
    records: DataFrame, stored: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return each distinct record's ``id_columns``, key and lowest matching ``stored_id``, if any."""
    keys = checkpoint(
        normalize_key(records.select(*id_columns, *NATURAL_KEY)).distinct()
    )
    min_stored_ids = stored.groupBy(*NATURAL_KEY).agg(
        F.min("stored_id").alias("stored_id")
    )
    return lookup(keys, min_stored_ids, NATURAL_KEY, spread_by=id_columns)
