"""Tests that maintenance operations leave the store consistent and are idempotent."""

from __future__ import annotations

from lexharvest.operators.audit import find_integrity_violations
from lexharvest.plans import maintenance
from lexharvest.plans.batches import validate_batch
from lexharvest.rules import load_rules
from lexharvest.sinks.store import parquet_store
from lexharvest.sources.tables import read_table
from tests.support.tables import (
    make_df,
    make_link,
    regulation,
    collect_sorted_tuples,
    write_tables,
)


def test_audit_detects_duplicate_ids(spark):
    regulations_df = make_df(
        spark, "regulations", [regulation(1), regulation(1), regulation(2)]
    )
    links_df = make_df(
        spark, "regulations_component", [make_link(5, 1), make_link(5, 2)]
    )
    expected = [("repeated_link_id", 5), ("repeated_regulation_id", 1)]
    assert (
        collect_sorted_tuples(
            find_integrity_violations(regulations_df, links_df), "problem", "id"
        )
        == expected
    )


def test_repair_links_is_idempotent(spark, awkward_dir, tmp_path):
    store = parquet_store(spark, str(tmp_path), copy_of=awkward_dir)
    assert maintenance.repair_links(store).total > 0
    assert maintenance.repair_links(store).total == 0


def test_compaction_remaps_and_deduplicates_links_but_preserves_orphans(
    spark, tmp_path
):
    retained_links = [
        make_link(1, 2),
        make_link(3, 2, None),
        make_link(5, 99),
        make_link(6, 99),
        make_link(7, None),
        make_link(8, None),
    ]
    source_dir = write_tables(
        tmp_path / "source",
        regulations=[regulation(1, title=" Decreto 1"), regulation(1, id=2)],
        regulations_component=[*retained_links, make_link(2, 1), make_link(4, 1, None)],
    )
    removed_df = maintenance.compact(
        parquet_store(spark, source_dir), str(tmp_path / "once")
    )
    compacted_store = parquet_store(spark, str(tmp_path / "once"))
    assert collect_sorted_tuples(removed_df, "id", "survivor_id") == [(2, 1)]
    assert collect_sorted_tuples(compacted_store.regulations.read(), "id", "title") == [
        (1, " Decreto 1")
    ]
    links = collect_sorted_tuples(compacted_store.links.read(), "id", "regulations_id")
    assert links == [(1, 1), (3, 1), (5, 99), (6, 99), (7, None), (8, None)]
    assert maintenance.compact(compacted_store, str(tmp_path / "twice")).isEmpty()


def test_merge_links_inserted_rows_and_is_idempotent(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "scraped_records")
    batch = validate_batch(records_df, load_rules(), ["received_at", "record_id"])
    source_store = parquet_store(spark, awkward_dir)
    merged_store = parquet_store(spark, str(tmp_path / "once"))
    actions_df = maintenance.merge_summaries(
        batch, source_store, str(tmp_path / "once")
    )

    inserted_ids = collect_sorted_tuples(
        actions_df.filter("merge_action = 'inserted'"), "id"
    )
    assert inserted_ids
    assert (
        collect_sorted_tuples(
            merged_store.links.read().exceptAll(source_store.links.read()),
            "regulations_id",
        )
        == inserted_ids
    )
    assert source_store.links.read().exceptAll(merged_store.links.read()).isEmpty()
    assert maintenance.merge_summaries(
        batch, merged_store, str(tmp_path / "twice")
    ).isEmpty()
