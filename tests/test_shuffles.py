"""Tests for shuffle volume and edge-case correctness in document matching."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import length, lit
from pyspark.sql.classic.dataframe import DataFrame

from lexharvest.operators.crawl_history import build_document_history
from lexharvest.operators.documents import aggregate_by_document, get_stored_keys
from lexharvest.plans import ingest
from lexharvest.plans.batches import validate_batch
from lexharvest.plans.load import insert_regulations, load, plan_load
from lexharvest.queries import crawls
from lexharvest.rules import Rule
from lexharvest.sinks.store import parquet_store
from tests.support.model import model_of
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    day,
    make_df,
    make_link,
    record,
    regulation,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_load import make_validated_batch


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    """Apply cluster-like settings and disable AQE, which hides exchanges inside query stages."""
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        yield


@pytest.fixture
def saved(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is checkpointed during the test."""
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    return checkpointed_dfs


def measure_shuffle_bytes(*executed_dfs: DataFrame) -> int:
    """Return the total uncompressed bytes shuffled by these already executed DataFrames."""

    def sum_exchange_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_exchange_bytes(children.apply(n)) for n in range(children.size())
        )

    return sum(
        sum_exchange_bytes(df._jdf.queryExecution().executedPlan())
        for df in executed_dfs
    )


def make_long_text(seed: int) -> str:
    """Return a deterministic pseudorandom string of 10,000 characters."""
    return Random(seed).randbytes(5000).hex()


def test_documents_span_all_partitions_and_are_clustered_by_entity_within_each(spark):
    rows = [
        regulation(n, entity=f"Faros {n % 3}", created_at=day(-n)) for n in range(300)
    ]
    partitions = (
        aggregate_by_document(make_df(spark, "regulations", rows), ["id"])
        .rdd.glom()
        .collect()
    )
    assert len(partitions) > 1
    for partition in partitions:
        dates = [
            [row.created_at for row in group]
            for _, group in groupby(partition, lambda r: r.entity)
        ]
        assert len(dates) == 3 and dates == list(map(sorted, dates))


def test_each_key_column_distinguishes_documents_even_when_null(spark):
    key_columns = ["entity", "title", "created_at", "external_link"]
    rows = [
        regulation(0),
        *(regulation(0, id=n, **{c: None}) for n, c in enumerate(key_columns, 1)),
    ]
    stored_keys_df = get_stored_keys(make_df(spark, "regulations", rows[1::2]))
    documents_df = aggregate_by_document(
        make_df(spark, "regulations", 2 * rows), ["id"], stored_keys_df
    )
    expected = [(0, 2, None), (1, 2, 1), (2, 2, None), (3, 2, 3), (4, 2, None)]
    assert collect_sorted_tuples(documents_df, "id", "copies", "stored_id") == expected


def test_restart_shuffles_summaries_only_for_unfinished_entities(
    spark, tmp_path, saved
):
    rejected_record = record(100, entity="Canales", gtype="g" * 51)
    batch = make_validated_batch(
        spark,
        rejected_record,
        *(record(n, summary=make_long_text(n)) for n in range(100)),
    )
    store = parquet_store(spark, str(tmp_path))
    plan = plan_load(batch, store)
    initial_shuffle_bytes = measure_shuffle_bytes(*saved)
    insert_regulations(plan, store)
    saved.clear()
    restart_plan = plan_load(batch, store, mostly_stored=True)
    assert (restart_plan.new, restart_plan.stored) == (
        1,
        100,
    ) and restart_plan.insertable.isEmpty()
    assert 0 < measure_shuffle_bytes(*saved) < initial_shuffle_bytes / 10


@pytest.mark.parametrize("size", [0, 7])
def test_incorrect_mostly_stored_hint_does_not_change_load_result(
    spark, tmp_path, size
):
    null_key_fields = {
        "title": None,
        "created_at": None,
        "entity": None,
        "external_link": None,
    }
    records = [
        record(1, gtype="g" * 51),
        record(2, summary="B"),
        record(2, summary="A"),
        record(3, **null_key_fields, summary="Blank"),
        record(4, entity=None),
        record(5, entity="Canales", gtype="g" * 51),
        record(6, entity="Puertos"),
    ]
    stored_rows = [
        regulation(1),
        regulation(4, entity=None),
        regulation(6, entity="Puertos"),
    ]
    original_dir = write_tables(tmp_path / "original", regulations=stored_rows)
    batch = make_validated_batch(
        spark, *records[:size], rules=(Rule("created_at", "date"),)
    )

    def load_and_collect(mostly_stored: bool) -> list[list[tuple]]:
        store = parquet_store(spark, str(tmp_path / str(mostly_stored)), original_dir)
        result = load(batch, store, complete_links=True, mostly_stored=mostly_stored)
        output_dfs = [
            result.added(),
            store.links.read(),
            result.counters(),
            result.preview(),
        ]
        return [collect_sorted_tuples(df, *df.columns) for df in output_dfs]

    expected = load_and_collect(False)
    assert len(expected[0]) == min(size, 2) and load_and_collect(True) == expected


def test_link_repair_does_not_reshuffle_keys(spark, tmp_path, saved):
    urls = [f"https://example.org/{make_long_text(n)}" for n in range(50)]
    stored_rows = [
        regulation(n % 50, id=n, external_link=urls[n % 50]) for n in range(80)
    ]
    store = parquet_store(
        spark, str(tmp_path / "copy"), write_tables(tmp_path, regulations=stored_rows)
    )
    batch = make_validated_batch(
        spark, *(record(n, external_link=url) for n, url in enumerate(urls))
    )
    assert load(batch, store, complete_links=True).links.total == 80
    total_key_bytes = (50 + 80) * len(urls[0])
    assert total_key_bytes / 2 < measure_shuffle_bytes(*saved) < 1.1 * total_key_bytes


@pytest.mark.parametrize("colliding", [False, True])
def test_link_repair_links_all_matching_stored_rows_and_no_others(
    spark, tmp_path, monkeypatch, colliding
):
    monkeypatch.setattr("lexharvest.primitives.relational.MIN_HOT_ROWS", 3)
    if colliding:
        monkeypatch.setattr(
            "lexharvest.plans.load.key_hash", lambda: length("external_link")
        )
    null_key_fields = {"title": None, "created_at": None, "entity": None}
    stored_rows = [
        regulation(1),
        *(regulation(2, id=n) for n in (20, 21, 22, 22)),
        *(regulation(3, id=n, **null_key_fields) for n in (30, 31)),
        *(regulation(4, id=n) for n in (40, 41)),
    ]
    original_dir = write_tables(
        tmp_path,
        regulations=stored_rows,
        regulations_component=[make_link(1, 20, None)],
    )
    records = [record(1), record(2), record(2), record(3, **null_key_fields)]
    batch = make_validated_batch(spark, *records, rules=(Rule("created_at", "date"),))
    store = parquet_store(spark, str(tmp_path / "copy"), original_dir)
    result = load(batch, store, complete_links=True)
    added_links = collect_sorted_tuples(
        result.links.read_back(), "id", "regulations_id"
    )
    assert added_links == list(enumerate([31, 30, 22, 22, 21, 1], 2))
    assert collect_sorted_tuples(result.counters(), "entity", "links_repaired") == [
        (None, 2),
        ("Faros", 4),
    ]


def test_run_counters_do_not_shuffle_keys(spark, tmp_path):
    def make_run_record(run_id: int, number: int, **overrides) -> dict:
        return record(
            number, batch_id=run_id, external_link=make_long_text(number), **overrides
        )

    null_key_fields = {"title": None, "created_at": None, "entity": None}
    rejected_fields = {"entity": "Canales", "gtype": "g" * 51}
    rows = [make_run_record(run_id, 1) for run_id in (1, 1, 2)]
    rows += [make_run_record(run_id, 2, **null_key_fields) for run_id in (2, 3, 3)]
    rows += [make_run_record(run_id, 3, **rejected_fields) for run_id in (3, 4, 4)]
    records_df = make_df(spark, "scraped_records", rows).withColumnRenamed(
        "batch_id", "run_id"
    )
    batch = validate_batch(records_df, (Rule("created_at", "date"),), ["run_id"])
    counters_df = ingest._count_outcomes_per_run(
        plan_load(batch, parquet_store(spark, str(tmp_path)))
    )
    expected = [(1, 2, 0, 1, 1), (2, 2, 1, 0, 1), (3, 3, 2, 0, 0), (4, 2, 0, 1, 0)]
    assert sorted(map(tuple, counters_df.collect())) == expected
    assert 0 < measure_shuffle_bytes(counters_df) < len(make_long_text(1))


def test_run_counters_handle_hash_collisions(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(ingest, "key_hash", lambda: length("external_link"))
    counters_df = crawls.crawl_and_ingest(spark, awkward_dir)
    assert_same_rows(counters_df, list(model_of(awkward_dir).crawl_and_ingest()))


def make_valid_records_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of valid records in which every key column except the title is null."""
    schema = "title string, fetched_at timestamp_ntz, page_id long, run_id long, summary string"
    null_column_types = {
        "entity": "string",
        "created_at": "timestamp_ntz",
        "external_link": "string",
    }
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in null_column_types.items()
    }
    return spark.createDataFrame(rows, schema).withColumns(
        null_columns | {"row_num": lit(1)}
    )


def test_document_history_shuffles_each_summary_once_per_exchange(spark):
    history_df = build_document_history(
        make_valid_records_df(
            spark, [(str(n), day(n), n, n, make_long_text(n)) for n in range(50)]
        )
    )
    assert len(history_df.collect()) == 50
    assert 0 < measure_shuffle_bytes(history_df) < 2.2 * 50 * len(make_long_text(0))


def test_document_history_handles_nulls_duplicates_and_ties(spark):
    rows = [
        *2 * [("Repeated", day(1), 1, 1, "")],
        ("Repeated", day(2), 2, 1, "A"),
        ("Repeated", day(3), 3, 2, None),
        ("Tied", day(1), 1, 1, "Z"),
        ("Tied", day(1), 1, 2, "A"),
        ("Tied", day(1), 1, 2, "B"),
        ("Tied", None, 9, None, "A"),
        (None, None, None, None, None),
    ]
    history_columns = [
        "first_seen",
        "last_seen",
        "sightings",
        "run_count",
        "summary_versions",
    ]
    assert collect_sorted_tuples(
        build_document_history(make_valid_records_df(spark, rows)),
        "title",
        *history_columns,
        "latest_summary",
    ) == [
        (None, None, None, 1, 0, 0, None),
        ("Repeated", day(1), day(3), 4, 2, 2, None),
        ("Tied", day(1), day(1), 4, 2, 3, "B"),
    ]
    assert build_document_history(make_valid_records_df(spark, [])).isEmpty()
