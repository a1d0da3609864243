"""Check that streaming results match the batch jobs, even when a crash replays a micro-batch."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexharvest.operators.audit import find_integrity_violations
from lexharvest.operators.documents import NATURAL_KEY
from lexharvest.queries import streams, streams_sql
from lexharvest.rules import load_rules
from lexharvest.schemas import SCRAPED_RECORDS
from lexharvest.sinks.store import parquet_store
from lexharvest.streaming.backfill import Backfill
from lexharvest.streaming.folders import Schedule, read_folder_stream
from lexharvest.streaming.loading import load_records
from lexharvest.streaming.monitors import daily_validation_counts
from tests.support.model import model_of
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    record,
    settings,
    collect_sorted_tuples,
    with_failing_link_inserts,
)


def test_streaming_ingest_matches_batch_ingest(spark, data_dir):
    model = model_of(data_dir)
    added_df = streams.stream_ingest(spark, data_dir)
    expected = [row | {"link_count": 1} for row in model.ingest_listings()]
    assert_same_rows(
        added_df.select(*NATURAL_KEY, "rtype_id", "link_count", "components_id"),
        expected,
    )
    assert_same_rows(added_df.select("id"), expected)
    versions = {
        (*row["key"], row["summary"], row["update_at"]) for row in model.valid_records()
    }
    assert (
        set(collect_sorted_tuples(added_df, *NATURAL_KEY, "summary", "update_at"))
        <= versions
    )


def test_new_content_matches_model_when_watermarks_are_not_broadcast(
    spark, awkward_dir
):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        new_content_df = streams.stream_new_content(spark, awkward_dir)
    assert_same_rows(new_content_df, list(model_of(awkward_dir).stream_new_content()))


def test_backfill_streams_multi_file_table_in_place(spark, awkward_dir, tmp_path):
    records = pq.read_table(f"{awkward_dir}/scraped_records.parquet")
    write_options = {
        "max_rows_per_file": records.num_rows // 6,
        "row_group_size": records.num_rows // 6,
    }
    pq.write_to_dataset(records, tmp_path / "scraped_records.parquet", **write_options)
    backfill, batch_sizes = Backfill(spark), []
    stream_df = backfill.stream_of(str(tmp_path), "scraped_records")
    backfill.run(
        lambda schedule: schedule.start_each(
            stream_df, lambda df, _: batch_sizes.append(df.count())
        )
    )
    assert len(batch_sizes) > 1 and sum(batch_sizes) == records.num_rows
    assert [path.name for path in Path(backfill.folder).iterdir()] == ["progress"]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_load_records, streams_sql.STREAM_LOAD_RECORDS),
        (streams.stream_validate_handoffs, streams_sql.STREAM_VALIDATE_HANDOFFS),
        (streams.stream_validation_metrics, streams_sql.STREAM_VALIDATION_METRICS),
    ],
    ids=["load", "append", "aggregate"],
)
def test_micro_batch_replay_is_idempotent(spark, awkward_dir, monkeypatch, query, sql):
    original_start = Schedule.start

    def crash_before_commit_and_restart(schedule, writer):
        first_run = original_start(schedule, writer)
        first_run.awaitTermination()
        for name_template in ("{}", ".{}.crc"):
            commit_file = Path(
                schedule.progress_dir,
                "commits",
                name_template.format(first_run.lastProgress.batchId),
            )
            commit_file.unlink()
        return original_start(schedule, writer)

    monkeypatch.setattr(Schedule, "start", crash_before_commit_and_restart)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_restart_repairs_links_after_failure_between_writes(spark, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    store = parquet_store(spark, str(tmp_path / "store"))
    make_df(spark, "scraped_records", [record(1), record(2)]).write.parquet(
        f"{input_dir}/1"
    )
    start_load = partial(
        load_records,
        read_folder_stream(spark, input_dir, SCRAPED_RECORDS),
        load_rules(),
        quarantine_path=str(tmp_path / "quarantine"),
        schedule=Schedule(str(tmp_path / "progress")),
    )
    with pytest.raises(StreamingQueryException, match="outage"):
        start_load(with_failing_link_inserts(store)).awaitTermination()

    backdated_record = record(3, created_at="1999-01-01")
    make_df(spark, "scraped_records", [record(2), backdated_record]).write.parquet(
        f"{input_dir}/2"
    )
    start_load(store).awaitTermination()
    stored_rows = collect_sorted_tuples(store.regulations.read(), "id", "title")
    assert stored_rows == [(n, f"Decreto {n}") for n in (1, 2, 3)]
    assert find_integrity_violations(
        store.regulations.read(), store.links.read()
    ).isEmpty()


def test_totals_are_readable_while_stream_is_running(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    records_df = read_folder_stream(spark, str(input_dir), SCRAPED_RECORDS)
    totals = daily_validation_counts(records_df, load_rules(), str(tmp_path / "totals"))
    streaming_query = totals.start(
        Schedule(str(tmp_path / "progress"), interval="200 milliseconds")
    )
    try:
        for batch_num, expected in enumerate([[(1,)], [(2,)]]):
            make_df(spark, "scraped_records", [record(1)]).write.parquet(
                str(tmp_path / "due")
            )
            (tmp_path / "due").rename(input_dir / str(batch_num))
            # The first call can return after a directory listing that began before the files arrived.
            streaming_query.processAllAvailable()
            streaming_query.processAllAvailable()
            assert (
                collect_sorted_tuples(totals.current(), "total_input_rows") == expected
            )
    finally:
        streaming_query.stop()
