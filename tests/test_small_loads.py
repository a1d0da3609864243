"""Check that loading a small batch skips most of a large store without missing any matches."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif, shiftright

from lexharvest.plans.batches import validate_batch
from lexharvest.plans.load import load
from lexharvest.primitives import relational
from lexharvest.rules import load_rules
from lexharvest.sinks import footers
from lexharvest.sinks.store import parquet_store
from tests.support.tables import (
    day,
    make_df,
    record,
    regulation,
    settings,
    collect_sorted_tuples,
)


def count_scanned_rows(spark, df) -> int:
    """Execute ``df`` and return the number of rows its Parquet scans output before filtering."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_spark_jobs(spark, action) -> int:
    spark.sparkContext.setJobGroup(job_group := f"counted-{id(action)}", "")
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_load_skips_files_from_other_months_but_finds_backdated_duplicate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lexharvest.sinks.store.REGULATIONS_PER_FILE", 100)
    store = parquet_store(spark, str(tmp_path))
    rows = [regulation(n, created_at=day(n * 7919 % 3000)) for n in range(3000)]
    store.regulations.restore(make_df(spark, "regulations", rows))
    assert len(store.regulations.read().inputFiles()) > 25
    assert (
        count_spark_jobs(spark, parquet_store(spark, str(tmp_path)).regulations.last_id)
        == 0
    )

    records = [
        record(0, created_at=str(day(0))),
        record(5000, created_at=str(day(2990))),
    ]
    batch = validate_batch(
        make_df(spark, "scraped_records", records), load_rules(), ["record_id"]
    )
    result = load(batch, store)
    assert collect_sorted_tuples(result.plan.documents, "record_id", "stored_id") == [
        (0, 0),
        (5000, None),
    ]
    assert collect_sorted_tuples(result.added(), "id") == [(3000,)]
    assert 0 < count_scanned_rows(spark, result.plan.nearby_keys) < 400
    assert count_scanned_rows(spark, result.regulations.read_back()) == 1


@pytest.mark.parametrize(("limit", "statistics"), [(64, True), (2, True), (64, False)])
def test_row_count_and_max_id_reflect_appended_files(
    spark, tmp_path, monkeypatch, limit, statistics
):
    monkeypatch.setattr(footers, "MAX_FOOTERS", limit)
    table_dir = tmp_path / "two words" / "regulations.parquet"
    table_dir.mkdir(parents=True)
    table = parquet_store(spark, str(table_dir.parent)).regulations
    written_ids = []
    for ids_per_file in ([[]], [[-9, -7]], [[3], [], [2**40, 1], [8], [5, 6]], [[4]]):
        for ids in ids_per_file:
            path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            arrow_table = pa.table({"id": pa.array(ids, pa.int64())})
            pq.write_table(
                arrow_table, path, row_group_size=1, write_statistics=statistics
            )
            written_ids += ids
        assert table.last_id() == max(written_ids, default=0)
        assert table.exceeds(len(written_ids) - 1) and not table.exceeds(
            len(written_ids)
        )


@pytest.mark.parametrize(("buckets", "kept"), [(5000, 118), (3, 1000)])
def test_range_filter_covers_every_value(spark, monkeypatch, buckets, kept):
    monkeypatch.setattr(relational, "MAX_RANGES", 3)
    monkeypatch.setattr(relational, "MAX_BUCKETS", buckets)
    values = [None, 1, 15, 500, 600, 999]
    df = spark.range(2000).select(nullif("id", lit(0)).alias("n"))
    keys_df = df.filter(col("n").isin(values) | col("n").isNull())
    filtered_df = df.filter(
        relational.build_range_filter(keys_df, "n", shiftright("n", 3))
    )
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() == kept
