"""Ingestion jobs that extract, validate and load records from stored or crawled pages."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from lexharvest.operators import gate
from lexharvest.operators.documents import NATURAL_KEY, key_hash, normalize_key
from lexharvest.operators.extraction import (
    DEFAULT_EXTRACTION,
    PAGE_ORDER,
    ExtractionSettings,
    cells_to_records,
    extract_records,
)
from lexharvest.operators.gate import RUN_KEY, RUN_ORDER
from lexharvest.plans.batches import validate_batch
from lexharvest.plans.load import LoadPlan, LoadResult, load
from lexharvest.primitives.ordering import with_preceding_aggregates
from lexharvest.primitives.relational import lookup
from lexharvest.rules import RuleSet
from lexharvest.schemas import RECORD_FIELDS
from lexharvest.sinks.store import Store
from lexharvest.sources.listings import html_rows, explode_rows
from lexharvest.sources.sites import PageSource, fetch_pages, plan_requests
from lexharvest.workspace import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
    save_if_absent,
)

log = logging.getLogger(__name__)


def extract(
    pages: DataFrame,
    agencies: DataFrame,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Run only the extraction stage: checkpoint the extracted records and log their count."""
    records = extract_records(pages, agencies, settings).select(
        *PAGE_ORDER, *RECORD_FIELDS
    )
    checkpointed, record_count = checkpoint_and_count(records)
    log.info("extracted %d records", record_count)
    return checkpointed


def ingest(
    pages: DataFrame,
    agencies: DataFrame,
    rules: RuleSet,
    store: Store,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
    complete_links: bool = True,
) -> LoadResult:
    """Run the main ingestion job: append new, valid regulations from ``pages`` to ``store``.

    Safe to retry after a failure at any point, since only missing rows and links are added. On a
    known first attempt, disable ``complete_links`` to avoid reading the link table.
    """
    batch = validate_batch(
        extract_records(pages, agencies, settings), rules, PAGE_ORDER
    )
    log.info("extracted %d records", batch.metrics.total_input_rows)
    return load(batch, store, complete_links)


def gated_ingest(
    runs: DataFrame,
    pages: DataFrame,
    agencies: DataFrame,
    rules: RuleSet,
    store: Store,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
    verdicts_path: str | None = None,
) -> DataFrame:
    """Ingest pages for runs that are forced or have content newer than the store.

    Returns each run's ``content_check``, ``records_scraped`` and ``records_inserted``. A run's
    remaining pages are parsed only if it passes the content check on its first (probe) pages.

    Args:
        verdicts_path: where the content check results are persisted. Retry a failed job with the
            same path, or its partial writes would make the check skip the remaining data.
    """
    probe_records = checkpoint(
        extract_records(pages.filter(gate.is_probed()), agencies, settings)
    )
    verdicts = _checkpoint_content_checks(runs, probe_records, store, verdicts_path)
    remaining_pages = gate.filter_requested_records(
        gate.filter_loadable_runs(verdicts), pages.filter(~gate.is_probed())
    )
    remaining_records = checkpoint(extract_records(remaining_pages, agencies, settings))
    return _load_eligible_runs(
        verdicts, probe_records.unionByName(remaining_records), rules, store
    )


def gated_crawl(
    runs: DataFrame,
    sites: PageSource,
    agencies: DataFrame,
    rules: RuleSet,
    store: Store,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
    verdicts_path: str | None = None,
) -> DataFrame:
    """Like ``gated_ingest``, but fetch pages on demand to avoid unnecessary requests.

    A run's remaining pages are requested only if it passes the content check on its probe pages.
    Also returns each run's ``pages_requested``.
    """
    requests = plan_requests(runs, agencies)
    probe_pages, probe_records = _crawl(
        requests.filter(gate.is_probed()), sites, agencies, settings
    )
    verdicts = _checkpoint_content_checks(runs, probe_records, store, verdicts_path)
    remaining_requests = requests.filter(~gate.is_probed()).join(
        gate.filter_loadable_runs(verdicts), RUN_KEY, "left_semi"
    )
    remaining_pages, remaining_records = _crawl(
        remaining_requests, sites, agencies, settings
    )
    run_counts = _load_eligible_runs(
        verdicts, probe_records.unionByName(remaining_records), rules, store
    )
    return _with_run_counts(
        run_counts, pages_requested=probe_pages.unionByName(remaining_pages)
    )


def crawl_and_ingest(
    runs: DataFrame,
    sites: PageSource,
    agencies: DataFrame,
    rules: RuleSet,
    store: Store,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
    max_pages: int | None = None,
) -> DataFrame:
    """Fetch and ingest each run's pages, up to ``max_pages`` if set, and return per-run counters.

    All runs are loaded in one batch, but the store and counters match sequential execution in
    start-time order: each document is attributed to the first run that saw it.
    """
    pages, records = _crawl(
        plan_requests(runs, agencies, max_pages), sites, agencies, settings
    )
    order = [*RUN_ORDER, "page_num", "row_num"]
    initial_counts = (
        store.regulations.read().groupBy("entity").agg(count("*").alias("initial"))
    )
    plan = load(validate_batch(records, rules, order), store, complete_links=True).plan

    run_counts = _with_run_counts(
        lookup(
            runs.select(*RUN_KEY, "started_at"),
            initial_counts,
            ["entity"],
            spread_by=["run_id"],
        ),
        pages_ok=pages.filter(col("outcome") == "ok"),
        extracted=records,
    )
    run_counts = checkpoint(
        run_counts.join(_count_outcomes_per_run(plan), "run_id", "left").fillna(0)
    )
    return with_preceding_aggregates(
        run_counts, ["entity"], RUN_ORDER, earlier=(F.sum, "inserted")
    ).select(
        *RUN_KEY,
        "pages_ok",
        "extracted",
        "valid",
        (col("initial") + coalesce("earlier", lit(0))).alias("existing"),
        "stored_duplicates",
        "batch_duplicates",
        "inserted",
    )


def _crawl(
    requests: DataFrame,
    sites: PageSource,
    agencies: DataFrame,
    settings: ExtractionSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return fetch results and extracted records. Checkpoints parsed cells, not raw HTML."""
    pages = checkpoint(
        fetch_pages(requests, sites, partial(html_rows, layout=settings.layout))
    )
    cells = explode_rows(pages, col("content"), instead_of="content")
    return pages, cells_to_records(cells, agencies, "fetched_at", settings)


def _checkpoint_content_checks(
    runs: DataFrame, records: DataFrame, store: Store, path: str | None
) -> DataFrame:
    path = path or new_scratch_path(runs.sparkSession, "verdicts")
    log.info("the gate keeps its verdicts in %s", path)
    verdicts = gate.check_runs_for_new_content(
        runs, gate.get_record_dates(records), store.regulations.read()
    )
    return save_if_absent(verdicts.select(*RUN_KEY, "num_pages", "content_check"), path)


def _load_eligible_runs(
    verdicts: DataFrame, records: DataFrame, rules: RuleSet, store: Store
) -> DataFrame:
    eligible_records = gate.filter_requested_records(
        gate.filter_loadable_runs(verdicts), records
    )
    batch = validate_batch(eligible_records, rules, [*PAGE_ORDER, "run_id"])
    inserted = load(batch, store, complete_links=True).plan.insertable
    run_counts = _with_run_counts(
        verdicts, records_scraped=eligible_records, records_inserted=inserted
    )
    return run_counts.drop("num_pages")


def _with_run_counts(runs: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a per-run row count column for each table, named after its keyword argument."""
    tagged_dfs = [
        table.select("run_id", lit(name).alias("_table"))
        for name, table in tables.items()
    ]
    count_exprs = [count_if(col("_table") == name).alias(name) for name in tables]
    run_counts = reduce(DataFrame.union, tagged_dfs).groupBy("run_id").agg(*count_exprs)
    return runs.join(run_counts, "run_id", "left").fillna(0, list(tables))


def _document_id(plan: LoadPlan) -> Column:
    """Return a document id unique within the batch: the key hash, or the full key on collision."""
    distinct_hash_count = plan.documents.select(key_hash()).distinct().count()
    return (
        key_hash()
        if distinct_hash_count == plan.new + plan.stored
        else struct(*NATURAL_KEY)
    )


def _count_outcomes_per_run(plan: LoadPlan) -> DataFrame:
    """Count load outcomes per run. Documents inserted by an earlier run count as already stored."""
    document_id = _document_id(plan).alias("document")
    occurrences = (
        normalize_key(plan.batch.records).groupBy("run_id", document_id).count()
    )
    inserted = plan.insertable.select(document_id, col("run_id").alias("inserted_by"))
    stored = plan.documents.filter(col("stored_id").isNotNull()).select(
        document_id, "stored_id"
    )
    outcomes = stored.unionByName(inserted, allowMissingColumns=True)
    record_count = col("count")
    run_id = col("run_id")
    was_stored = col("stored_id").isNotNull() | (col("inserted_by") != run_id)
    return (
        lookup(occurrences, outcomes, ["document"])
        .groupBy(run_id)
        .agg(
            F.sum(record_count).alias("valid"),
            F.sum(when(was_stored, record_count).otherwise(0)).alias(
                "stored_duplicates"
            ),
            F.sum(when(was_stored, 0).otherwise(record_count - 1)).alias(
                "batch_duplicates"
            ),
            count_if(col("inserted_by") == run_id).alias("inserted"),
        )
    )
