"""Idempotent, append-only load of a batch's new documents and their links."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    lit,
    posexplode,
    struct,
    when,
)

from lexharvest.operators import outcomes
from lexharvest.operators.audit import find_unlinked_regulations
from lexharvest.operators.documents import (
    NATURAL_KEY,
    key_hash,
    normalize_key,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.limits import is_oversize
from lexharvest.operators.outcomes import REFUSED, insertable, compute_load_stats
from lexharvest.plans.batches import Batch
from lexharvest.primitives.ordering import NumberedRows, number_rows
from lexharvest.primitives.relational import collect_distinct_if_few, lookup, prefilter
from lexharvest.schemas import DEFAULT_COMPONENT
from lexharvest.sinks.store import InsertResult, Store
from lexharvest.workspace import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
    observed,
    save_table,
)

log = logging.getLogger(__name__)

COUNTERS = (
    "processed",
    "existing",
    "stored_duplicates",
    "batch_duplicates",
    "inserted",
)
LINK_COUNTERS = ("links_new", "links_repaired")

# Prefilter the store before the shuffle when its row count exceeds this multiple of the batch's.
PREFILTER_RATIO = 5

_LINKS_PER_FILE = 10_000_000


@dataclass(frozen=True)
class LoadPlan:
    """The result of comparing a batch with a store. Always reflects the store's pre-load state.

    Attributes:
        documents: one row per natural key in the batch, with its first record, ``copies``,
            ``stored_copies`` and ``stored_id`` (null for new documents). With ``mostly_stored``,
            records of existing documents contain only the key and ordering columns.
        insertable: documents to insert. Excludes any entity with an oversize new document.
        regulations: a superset of the stored rows for the batch's entities.
        nearby_keys: ``get_stored_keys`` output covering at least the keys that match the batch.
        last_id: the highest stored id.
        new: number of new documents.
        stored: number of documents that already exist in the store.
        stored_copies: number of stored rows for those existing documents.
    """

    batch: Batch
    documents: DataFrame
    insertable: DataFrame
    regulations: DataFrame
    nearby_keys: DataFrame
    last_id: int
    new: int
    stored: int
    stored_copies: int

    def stats(self) -> DataFrame:
        """Return processed, existing, duplicate and inserted counts and a status per entity."""
        return compute_load_stats(self.documents, self.regulations)


@dataclass(frozen=True)
class LoadResult:
    """A load's plan and the insert result for each table.

    Attributes:
        repaired: the ``entity`` of each existing regulation whose missing link was added, or None
            if the load did not check for missing links.
    """

    plan: LoadPlan
    regulations: InsertResult
    links: InsertResult
    repaired: DataFrame | None = None

    def added(self) -> DataFrame:
        """Read the inserted regulations from the store, with their ``link_id`` and component."""
        links = self.links.read_back().toDF("link_id", "id", "components_id")
        return self.regulations.read_back().join(links, "id", "left")

    def counters(self) -> DataFrame:
        """Return the plan's ``stats`` with counts of new and repaired links."""
        stats = self.plan.stats().withColumn("links_new", col("inserted"))
        if self.links.total == self.regulations.total:
            return stats.withColumn("links_repaired", lit(0).cast("bigint"))
        repair_counts = self.repaired.groupBy("entity").agg(
            count("*").alias("links_repaired")
        )
        return lookup(stats, repair_counts, ["entity"]).fillna({"links_repaired": 0})

    def preview(self) -> DataFrame:
        """Return the first existing records and the first new records for each entity."""
        batch = self.plan.batch
        documents = self.plan.documents
        is_new = col("stored_id").isNull()
        existing_keys = documents.filter(~is_new).select(*NATURAL_KEY)
        existing_records = lookup(
            normalize_key(batch.records),
            existing_keys,
            NATURAL_KEY,
            "left_semi",
            batch.order,
        )
        new_records = documents.filter(is_new).select(existing_records.columns)
        labelled = existing_records.withColumn(
            "outcome", lit(outcomes.STORED_DUPLICATE)
        ).union(new_records.withColumn("outcome", lit(outcomes.NEW)))
        return outcomes.preview(labelled, batch.order)

    def profile(self) -> DataFrame:
        """Summarize each entity's inserted rows by type and most frequent dates."""
        return outcomes.profile(self.regulations.read_back())

    def full_report(self, path: str | None = None) -> DataFrame:
        """Save ``counters``, ``preview`` and ``profile`` as one table, and return it.

        The columns are ``entity``, ``section``, ``place``, ``item`` and a nullable ``amount``.
        """
        map_args = [
            expr for name in COUNTERS + LINK_COUNTERS for expr in (lit(name), col(name))
        ]
        counts = self.report().select(
            "entity",
            lit("counts").alias("section"),
            posexplode(create_map(*map_args)).alias("place", "item", "amount"),
        )
        examples = self.preview().select(
            "entity", "outcome", "place", "display_key", lit(None)
        )
        rows = (
            counts.withColumn("place", col("place") + 1)
            .union(examples)
            .union(self.profile())
        )
        return save_table(
            rows, path or new_scratch_path(rows.sparkSession, "load-report")
        )

    def report(self, path: str | None = None) -> DataFrame:
        """Save the per-entity counters, by default to a scratch path, and log their totals."""
        path = path or new_scratch_path(self.plan.documents.sparkSession, "load-report")
        stats, totals = observed(
            partial(save_table, path=path),
            self.counters(),
            **{
                name: coalesce(F.sum(name), lit(0)) for name in COUNTERS + LINK_COUNTERS
            },
            refused_entities=count_if(col("status") == REFUSED),
        )
        level = logging.WARNING if totals["refused_entities"] else logging.INFO
        log.log(level, "load totals: %s; counters per entity are in %s", totals, path)
        return stats


def _compare_with_store(
    records: DataFrame, order: Sequence[str], stored_keys: DataFrame
) -> DataFrame:
    """Run ``aggregate_by_document`` and add each key's stored row count as ``stored_copies``."""
    documents = aggregate_by_document(records, order, stored_keys, _rows=count("*"))
    return documents.withColumn("stored_copies", col("_rows") - col("copies")).drop(
        "_rows"
    )


def _compare_keys_first(batch: Batch, stored_keys: DataFrame) -> DataFrame:
    """Like ``_compare_with_store``, but shuffle full records only for entities with new documents.

    Inserts are all-or-nothing per entity, so few entities have new documents on a reload.
    """
    is_new = col("stored_id").isNull()
    keys = checkpoint(
        _compare_with_store(
            batch.records.select(*NATURAL_KEY, *batch.order), batch.order, stored_keys
        )
    )
    pending_entities, entity_count = checkpoint_and_count(
        keys.filter(is_new).select("entity").distinct()
    )
    existing_keys = keys.filter(~is_new)
    pending_documents = _compare_with_store(
        prefilter(batch.records, pending_entities, ["entity"], entity_count),
        batch.order,
        prefilter(
            existing_keys.select(*NATURAL_KEY, "stored_id"),
            pending_entities,
            ["entity"],
            entity_count,
        ),
    )
    return pending_documents.filter(is_new).unionByName(
        existing_keys, allowMissingColumns=True
    )


def plan_load(batch: Batch, store: Store, mostly_stored: bool = False) -> LoadPlan:
    """Compare ``batch`` with the regulations in ``store``, reading only the stored keys.

    A store much larger than the batch is pruned at scan time. Filters on the batch's entities and
    publication months skip whole files, and a filter on its key hashes drops most remaining rows.
    Backdated records are still matched because their months are included in the filter.
    """
    last_id = store.regulations.last_id()
    regulations = store.regulations.read()
    candidate_keys = get_stored_keys(regulations)
    batch_size = batch.metrics.total_valid_rows
    if store.regulations.exceeds(PREFILTER_RATIO * batch_size):
        candidate_keys = get_stored_keys(store.regulations.read_near(batch.records))
        if (entities := collect_distinct_if_few(batch.records, "entity")) is not None:
            is_in_batch = col("entity").isin(entities)
            regulations = regulations.filter(is_in_batch)
            candidate_keys = candidate_keys.filter(is_in_batch)
        candidate_keys = prefilter(
            candidate_keys, normalize_key(batch.records), NATURAL_KEY, batch_size
        )
    if mostly_stored:
        compared = _compare_keys_first(batch, candidate_keys)
    else:
        compared = _compare_with_store(batch.records, batch.order, candidate_keys)
    is_new = col("stored_id").isNull()
    documents, counts = observed(
        checkpoint,
        compared,
        new=count_if(is_new),
        stored=count("stored_id"),
        stored_copies=F.sum(when(~is_new, col("stored_copies"))),
        oversize=count_if(is_new & is_oversize()),
    )
    to_insert = (
        insertable(documents) if counts["oversize"] else documents.filter(is_new)
    )
    totals = counts["new"], counts["stored"], counts["stored_copies"] or 0
    return LoadPlan(
        batch, documents, to_insert, regulations, candidate_keys, last_id, *totals
    )


def insert_regulations(plan: LoadPlan, store: Store) -> InsertResult:
    """Insert the new regulations, assigning ids in batch order. This is a load's first write."""
    if not plan.new:
        return InsertResult(store.regulations, after=plan.last_id, last=plan.last_id)
    records = plan.insertable.drop("stored_copies")
    numbered = number_rows(
        records, plan.batch.order, "id", scanned=plan.new + plan.stored
    )
    return store.regulations.insert(numbered, expected_last_id=plan.last_id)


def _link_columns(component_id: int) -> list[Column]:
    return [col("id").alias("regulations_id"), lit(component_id).alias("components_id")]


def build_links(
    parents: DataFrame, component_id: int = DEFAULT_COMPONENT, after: int = 0
) -> NumberedRows:
    """Build one link per ``id`` in ``parents``, numbered in descending parent id order.

    Other columns of ``parents`` are passed through until the links are inserted.
    """
    links = parents.select(*_link_columns(component_id), *parents.drop("id").columns)
    return number_rows(links, [desc("regulations_id")], "id", after)


def build_links_for_inserted(
    parents: InsertResult, component_id: int = DEFAULT_COMPONENT
) -> NumberedRows:
    """Build links for inserted rows, skipping the sort when ids are contiguous (the usual case)."""
    rows = parents.read_back()
    if parents.last - parents.after != parents.total:
        return build_links(rows.select("id"), component_id)
    num_files = parents.total // _LINKS_PER_FILE + 1
    parent_ids = rows.sparkSession.range(
        parents.after + 1, parents.last + 1, numPartitions=num_files
    )
    row_number = (parents.last + 1 - col("id")).alias("id")
    return NumberedRows(
        parent_ids.select(row_number, *_link_columns(component_id)), parents.total
    )


def _find_stored_rows(plan: LoadPlan, join_key: Column) -> DataFrame:
    """Return the ``regulations_id`` and ``entity`` of stored rows matching the batch's documents.

    The plan already has the ids of documents stored once. Duplicates are looked up by ``join_key``.
    """
    existing = plan.documents.filter(col("stored_id").isNotNull())
    stored_copies = col("stored_copies")
    rows = existing.filter(stored_copies == 1).select("stored_id", "entity")
    if plan.stored_copies > plan.stored:
        duplicate_keys = existing.filter(stored_copies > 1).select(
            join_key.alias("_key"), "entity"
        )
        candidate_keys = plan.nearby_keys.select(join_key.alias("_key"), "stored_id")
        matches = lookup(
            candidate_keys, duplicate_keys, ["_key"], "inner", spread_by=["stored_id"]
        )
        rows = rows.unionByName(matches.drop("_key"))
    return rows.withColumnRenamed("stored_id", "regulations_id")


def _find_unlinked_rows(plan: LoadPlan, store: Store) -> DataFrame:
    """Return the ``id`` and ``entity`` of stored rows that match the batch but have no link."""
    parent_id = col("regulations_id")
    checkpoint_with_stats = partial(
        observed, checkpoint, n=count("*"), low=F.min(parent_id), high=F.max(parent_id)
    )
    # Hashes are much smaller than keys and never miss a match, so extra rows indicate a collision.
    ids, stats = checkpoint_with_stats(_find_stored_rows(plan, key_hash()))
    if stats["n"] != plan.stored_copies:
        ids, stats = checkpoint_with_stats(
            _find_stored_rows(plan, struct(*NATURAL_KEY))
        )
    # Links are appended with their parents, so a parent id range filter skips most link files.
    links = store.links.read().filter(parent_id.between(stats["low"], stats["high"]))
    links = prefilter(links, ids, ["regulations_id"], stats["n"])
    return find_unlinked_regulations(ids.toDF("id", "entity"), links)


def load(
    batch: Batch,
    store: Store,
    complete_links: bool = False,
    component_id: int = DEFAULT_COMPONENT,
    mostly_stored: bool = False,
) -> LoadResult:
    """Append the first record for each new natural key and link it to ``component_id``.

    Missing tables are created. Existing rows are never modified, and an empty or already loaded
    batch writes nothing. Parents are written before links, so an interrupted load can leave
    unlinked parents but never orphaned links.

    Args:
        complete_links: also link batch documents that are already stored but have no link. Enable
            this whenever a previous attempt may have been interrupted.
        mostly_stored: compare keys first and shuffle full records only for entities with new
            documents. Enable this when reloading a batch. The same rows are added either way,
            but a mostly new batch would incur the cost of a second comparison.
    """
    plan = plan_load(batch, store, mostly_stored)
    if batch.metrics.total_valid_rows == 0:
        log.info("the batch is empty, so the load is skipped")
        return LoadResult(
            plan, InsertResult(store.regulations), InsertResult(store.links)
        )
    store.create()
    parents = insert_regulations(plan, store)
    pending_links = build_links_for_inserted(parents, component_id)
    repaired = None
    if complete_links and plan.stored:
        missing_links = build_links(
            _find_unlinked_rows(plan, store), component_id, after=pending_links.total
        )
        pending_links = NumberedRows(
            pending_links.rows.unionByName(missing_links.rows.drop("entity")),
            pending_links.total + missing_links.total,
        )
        repaired = missing_links.rows
    links = store.links.insert(pending_links)
    log.info("inserted %d regulations and %d links", parents.total, links.total)
    return LoadResult(plan, parents, links, repaired)
