"""Tests for CSV exports, reading the output back with the standard library CSV reader."""

from __future__ import annotations

import csv
import logging
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lexharvest.operators import reports
from lexharvest.plans import export
from lexharvest.queries import reports_sql
from lexharvest.sinks.store import parquet_store
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    day,
    get_file_mtimes,
    make_df,
    make_link,
    regulation,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_tables,
)

BY_STORED_DATE = (
    "JOIN regulations r USING (id) ORDER BY r.created_at DESC NULLS FIRST, id"
)


def read_parts(output_dir: str) -> list[list[dict]]:
    parts = []
    for path in sorted(Path(output_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.DictReader(file)))
    return parts


@pytest.mark.parametrize(
    ("write", "sql", "order"),
    [
        (export.export_regulations, reports_sql.EXPORT_REGULATIONS, BY_STORED_DATE),
        (
            export.export_components,
            reports_sql.EXPORT_COMPONENTS,
            "ORDER BY component_id DESC",
        ),
    ],
    ids=export.REPORTS,
)
def test_part_files_preserve_values_and_sort_order(
    spark, awkward_dir, tmp_path, write, sql, order
):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result = write(parquet_store(spark, awkward_dir), str(tmp_path))
    rows = run_sql(awkward_dir, f"SELECT e.* FROM ({sql}) e {order}").to_pylist()
    expected = [
        {name: "" if v is None else str(v) for name, v in row.items()} for row in rows
    ]
    parts = read_parts(result.path)
    assert len(parts) > 1
    assert sum(parts, []) == expected
    assert result.rows == len(expected)
    assert re.fullmatch(r"[a-z]+_export_\d{8}_\d{6}", Path(result.path).name)


def test_exports_selected_report_to_single_file_with_limit(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "lexharvest")
    store = parquet_store(spark, awkward_dir)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        results = export.export(
            store, str(tmp_path), 30, [export.REGULATIONS], single_file=True
        )
    assert [len(part) for part in read_parts(results[export.REGULATIONS].path)] == [30]
    assert len(list(tmp_path.iterdir())) == 1
    assert re.search(
        r"exported 30 regulations of \d+ entities, dated \d{4}-.* to ", caplog.text
    )
    assert (
        dict(
            collect_sorted_tuples(
                results[export.REGULATIONS].summary, "gtype", "total_rows"
            )
        )["link"]
        == 30
    )


def test_summary_counts_every_gtype(spark, tmp_path):
    rows = [
        regulation(n, gtype=f"kind {n % 30:02}", created_at=day(n)) for n in range(60)
    ]
    store_dir = write_tables(
        tmp_path, regulations=[*rows, regulation(60, entity="Canales")]
    )
    summary_df = export.export_regulations(
        parquet_store(spark, store_dir), store_dir
    ).summary
    expected = [(f"kind {n:02}", 2, 61, 2, day(0), day(59)) for n in range(30)]
    assert collect_sorted_tuples(summary_df, *summary_df.columns) == expected


def test_empty_store_exports_no_files(spark, empty_dir, tmp_path):
    results = export.export(parquet_store(spark, empty_dir), str(tmp_path), limit=0)
    assert [(report.path, report.rows) for report in results.values()] == [
        (None, 0),
        (None, 0),
    ]
    assert not get_file_mtimes(tmp_path)


def test_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    (tmp_path / "report").mkdir()
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        export.export_components(
            parquet_store(spark, awkward_dir), str(tmp_path), "report"
        )


def test_components_failure_does_not_affect_regulations_export(
    spark, awkward_dir, tmp_path, monkeypatch
):
    failing_df = spark.range(1).filter(raise_error("a made-up failure").isNull())
    monkeypatch.setattr(reports, "components_report", lambda *_: failing_df)
    store = parquet_store(spark, awkward_dir)
    (result,) = export.export(store, str(tmp_path)).values()
    assert result.read().count() == store.regulations.read().count()
    with pytest.raises(PySparkException, match="made-up failure"):
        export.export(store, str(tmp_path), which=[export.COMPONENTS])


def test_get_latest_links_skips_orphans_before_applying_limit(spark):
    links = [make_link(n, 1 if n < 5 else 99) for n in range(3000)]
    latest_df = reports.get_latest_links(
        make_df(spark, "regulations", [regulation(1)]),
        make_df(spark, "regulations_component", links),
        limit=3,
    )
    assert collect_sorted_tuples(latest_df, "place", "id") == [(1, 4), (2, 3), (3, 2)]
