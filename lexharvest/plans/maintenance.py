"""Maintenance jobs that repair, deduplicate or update a store.

Parquet rows cannot be updated in place. Jobs that modify rows write a new store and leave the
original unchanged, so readers can be switched over once the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lexharvest.operators.audit import find_unlinked_regulations
from lexharvest.operators.documents import (
    NATURAL_KEY,
    normalize_key,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.limits import is_oversize
from lexharvest.plans.batches import Batch
from lexharvest.plans.load import build_links, build_links_for_inserted
from lexharvest.primitives.ordering import number_rows
from lexharvest.primitives.relational import lookup
from lexharvest.schemas import DEFAULT_COMPONENT
from lexharvest.sinks.store import InsertResult, Store, parquet_store, with_month
from lexharvest.sources.tables import table_path
from lexharvest.workspace import checkpoint, save_table


def repair_links(store: Store, component_id: int = DEFAULT_COMPONENT) -> InsertResult:
    """Insert a link to ``component_id`` for every regulation that has no links."""
    unlinked = find_unlinked_regulations(
        store.regulations.read().select("id"), store.links.read()
    )
    return store.links.insert(build_links(unlinked, component_id))


def compact(store: Store, output_dir: str) -> DataFrame:
    """Deduplicate ``store`` into ``output_dir``, keeping the first row for each natural key.

    Links to removed duplicates are remapped to the surviving row. Links are then deduplicated,
    keeping the lowest id, except for orphaned links, which are unchanged. Returns the ``id`` and
    ``survivor_id`` of each removed row.
    """
    regulations = store.regulations.read()
    links = store.links.read()
    keys = get_stored_keys(regulations)
    duplicate_keys = aggregate_by_document(keys, survivor_id=F.min("stored_id")).filter(
        col("copies") > 1
    )
    removed = save_table(
        lookup(keys, duplicate_keys, NATURAL_KEY, "inner", spread_by=["stored_id"])
        .filter(col("stored_id") != col("survivor_id"))
        .select(col("stored_id").alias("id"), "survivor_id")
    )
    survivors = regulations.join(removed, "id", "left_anti")
    save_table(with_month(survivors), table_path(output_dir, "regulations"))

    id_mapping = regulations.join(removed, "id", "left").select(
        col("id").alias("regulations_id"), coalesce("survivor_id", "id").alias("home")
    )
    remapped_links = (
        lookup(links, id_mapping, ["regulations_id"], spread_by=["id"])
        .groupBy(
            coalesce("home", "regulations_id").alias("regulations_id"),
            "components_id",
            when(col("home").isNull(), col("id")).alias("kept_apart"),
        )
        .agg(F.min("id").alias("id"))
    )
    save_table(
        remapped_links.select(links.columns),
        table_path(output_dir, "regulations_component"),
    )
    return removed


def merge_summaries(batch: Batch, store: Store, output_dir: str) -> DataFrame:
    """Upsert the batch's summaries into a new copy of ``store`` in ``output_dir``.

    The batch's first ordering column must be the received timestamp. The latest record within the
    store's size limits is used for each document. Its summary, if not null, overwrites that of
    older stored rows. New documents are inserted and linked as in a regular load. Existing links
    are unchanged.

    Returns the ``merge_action`` of each updated or inserted ``id``.
    """
    regulations = store.regulations.read()
    received_at_col, *sequence_cols = batch.order
    eligible_records = batch.records.filter(~is_oversize()).withColumn(
        "update_at", col(received_at_col)
    )
    latest_records = checkpoint(
        aggregate_by_document(
            eligible_records, batch.order, get_stored_keys(regulations), pick=F.max
        )
    )

    revisions = latest_records.dropna(subset=["stored_id", "summary"]).select(
        *NATURAL_KEY,
        col("summary").alias("revision"),
        col("update_at").alias("revised_at"),
    )
    is_older = coalesce(col("update_at") < col("revised_at"), lit(True))
    updates = save_table(
        lookup(
            normalize_key(regulations),
            revisions,
            NATURAL_KEY,
            "inner",
            spread_by=["id"],
        )
        .filter(is_older & ~col("summary").eqNullSafe(col("revision")))
        .select("id", "revision", "revised_at")
    )
    updated_regulations = regulations.join(updates, "id", "left").withColumns(
        {
            "summary": coalesce("revision", "summary"),
            "update_at": coalesce("revised_at", "update_at"),
        }
    )
    save_table(
        with_month(updated_regulations.select(regulations.columns)),
        table_path(output_dir, "regulations"),
    )
    save_table(store.links.read(), table_path(output_dir, "regulations_component"))

    merged_store = parquet_store(regulations.sparkSession, output_dir)
    new_records = latest_records.filter(col("stored_id").isNull())
    parents = merged_store.regulations.insert(
        number_rows(new_records, sequence_cols, "id")
    )
    merged_store.links.insert(build_links_for_inserted(parents))
    inserts = parents.read_back().select("id", lit("inserted").alias("merge_action"))
    return inserts.union(updates.select("id", lit("updated")))
