"""Streaming jobs that incrementally load the store or a directory of valid records.

The queries are stateless. Each micro-batch is deduplicated against the target, so late records
are never dropped, and a batch replayed after a failure writes only the missing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import StreamingQuery

from lexharvest.operators.extraction import DEFAULT_EXTRACTION, ExtractionSettings
from lexharvest.plans.batches import quarantine_oversize, validate_batch
from lexharvest.plans.ingest import ingest
from lexharvest.plans.load import load
from lexharvest.primitives.relational import build_range_filter, prefilter
from lexharvest.rules import RuleSet
from lexharvest.schemas import INT, LONG, RECORD, build_struct
from lexharvest.sinks.store import ParquetTable, Store
from lexharvest.sources.handoffs import HANDOFF_ORDER, unpack_handoffs
from lexharvest.streaming.folders import Schedule

# Ids that differ only in these low bits share one range filter when scanning the output.
_ID_RANGE_BITS = 16


def ingest_pages(
    pages: DataFrame,
    agencies: DataFrame,
    rules: RuleSet,
    store: Store,
    schedule: Schedule,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> StreamingQuery:
    """Run the main ingest pipeline on each micro-batch of a ``listing_pages`` stream."""

    def ingest_batch(batch_df: DataFrame, is_replay: bool) -> None:
        ingest(batch_df, agencies, rules, store, settings, complete_links=is_replay)

    return schedule.start_each(pages, ingest_batch)


def load_records(
    records: DataFrame,
    rules: RuleSet,
    store: Store,
    quarantine_path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Validate and load each micro-batch of a ``scraped_records`` stream.

    Oversize records are quarantined. Rejecting their whole entity instead would make the result
    depend on micro-batch boundaries.
    """

    def load_batch(batch_df: DataFrame, is_replay: bool) -> None:
        validated = validate_batch(batch_df, rules, ["record_id"])
        load(
            quarantine_oversize(validated, quarantine_path),
            store,
            complete_links=is_replay,
        )

    return schedule.start_each(records, load_batch)


def valid_records_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the ``validate_handoffs`` output table: typed records keyed by message and position."""
    return ParquetTable(
        spark, path, build_struct(build_struct(payload_id=LONG, record_num=INT), RECORD)
    )


def validate_handoffs(
    messages: DataFrame, rules: RuleSet, output: ParquetTable, schedule: Schedule
) -> StreamingQuery:
    """Append each valid record in a ``handoff_payloads`` stream to ``output`` exactly once.

    Messages may be redelivered at any time. A streaming ``dropDuplicates`` would keep every id in
    state indefinitely and shuffle all copies of a message to a single task.
    """

    def append_new_records(batch_df: DataFrame, _: bool) -> None:
        records = unpack_handoffs(batch_df.select("payload_id", "payload").distinct())
        validated = validate_batch(records, rules, HANDOFF_ORDER)
        if valid_count := validated.metrics.total_valid_rows:
            # Ids mostly increase over time, so a range filter skips most output files.
            bucket = shiftright("payload_id", _ID_RANGE_BITS)
            id_filter = build_range_filter(validated.records, "payload_id", bucket)
            existing_df = prefilter(
                output.read().filter(id_filter),
                validated.records,
                HANDOFF_ORDER,
                valid_count,
            )
            output.append(
                validated.records.join(existing_df, list(HANDOFF_ORDER), "left_anti")
            )

    return schedule.start_each(messages, append_new_records)
