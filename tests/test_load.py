"""Tests for load inserts and failure handling on each store type."""

from __future__ import annotations

import uuid

import pytest
from pyspark import TaskContext

from lexharvest.operators.audit import find_integrity_violations
from lexharvest.plans.batches import (
    filter_by_entity,
    quarantine_oversize,
    validate_batch,
)
from lexharvest.plans.load import load
from lexharvest.rules import Rule, load_rules
from lexharvest.schemas import REGULATIONS
from lexharvest.sinks.store import parquet_store
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    get_file_mtimes,
    make_df,
    make_link,
    record,
    regulation,
    settings,
    collect_sorted_tuples,
    write_tables,
)


def make_validated_batch(spark, *records: dict, rules=None):
    rules = load_rules() if rules is None else rules
    return validate_batch(
        make_df(spark, "scraped_records", records), rules, ["record_id"]
    )


@pytest.mark.parametrize("one_block", [0, 1000])
def test_task_retries_do_not_affect_ids_or_metrics(
    spark, tmp_path, monkeypatch, one_block
):
    monkeypatch.setattr("lexharvest.primitives.ordering.ONE_BLOCK_ROWS", one_block)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    records_df = make_df(spark, "scraped_records", map(record, range(1, 201)))
    flaky_df = records_df.mapInArrow(fail_first_attempt, records_df.schema)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        batch = validate_batch(flaky_df, load_rules(), ["record_id"])
        inserted_df = load(batch, parquet_store(spark, str(tmp_path))).added()
    assert batch.metrics.total_input_rows == 200
    expected = [(n, 201 - n, f"Decreto {n}") for n in range(1, 201)]
    assert collect_sorted_tuples(inserted_df, "id", "link_id", "title") == expected


def test_empty_and_duplicate_batches_write_nothing(spark, tmp_path):
    store = parquet_store(spark, str(tmp_path))
    records_df = make_df(spark, "scraped_records", [record(2)])
    load(make_validated_batch(spark, record(1)), store)
    mtimes_before = get_file_mtimes(tmp_path)
    load(make_validated_batch(spark, record(1)), store, complete_links=True)
    load(
        validate_batch(
            filter_by_entity(records_df, "faros"), load_rules(), ["record_id"]
        ),
        store,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_load_into_store_copy_does_not_modify_source(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "original",
        regulations=[regulation(7)],
        regulations_component=[make_link(3, 7)],
    )
    mtimes_before = get_file_mtimes(source_dir)
    store_copy = parquet_store(spark, str(tmp_path / "copy"), source_dir)
    load(make_validated_batch(spark, record(7), record(1)), store_copy)
    assert collect_sorted_tuples(store_copy.links.read(), "id", "regulations_id") == [
        (3, 7),
        (4, 8),
    ]
    assert get_file_mtimes(source_dir) == mtimes_before


def test_key_matching_is_null_safe_when_rules_allow_nulls(spark, tmp_path):
    store = parquet_store(spark, str(tmp_path))
    rules = (Rule("created_at", "date"),)
    null_fields = {"title": None, "created_at": None, "entity": None}
    load(
        make_validated_batch(
            spark, record(1, **null_fields, external_link=None), rules=rules
        ),
        store,
    )
    second_load = load(
        make_validated_batch(
            spark, record(2, **null_fields, external_link=""), rules=rules
        ),
        store,
    )
    assert tuple(second_load.plan.stats().first()) == (
        None,
        1,
        1,
        1,
        0,
        0,
        0,
        "nothing_new",
    )


def test_entity_with_oversize_record_is_rejected_and_logged(spark, tmp_path, caplog):
    batch = make_validated_batch(
        spark, record(1), record(2, rtype_id=str(2**31)), record(3, entity="Canales")
    )
    stats_df = load(batch, parquet_store(spark, str(tmp_path))).report()
    expected = [("Canales", 1, "loaded"), ("Faros", 0, "refused")]
    assert collect_sorted_tuples(stats_df, "entity", "inserted", "status") == expected
    assert "'refused_entities': 1" in caplog.text


def test_quarantine_stores_oversize_record_once_without_truncation(spark, tmp_path):
    oversize_record = record(2, gtype="g" * 51, classification_id=str(-(2**31) - 1))
    batch = make_validated_batch(spark, record(1), oversize_record, oversize_record)
    path = str(tmp_path / "quarantine")
    for _ in range(2):
        assert collect_sorted_tuples(
            quarantine_oversize(batch, path).records, "record_id"
        ) == [(1,)]
        quarantined = collect_sorted_tuples(
            spark.read.parquet(path), "record_id", "gtype", "oversize_columns"
        )
        assert quarantined == [(2, "g" * 51, "classification_id,gtype")]
