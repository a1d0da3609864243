"""Helpers for building, reading and comparing small test tables."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lexharvest.schemas import TABLES

# Disable partition coalescing and auto-broadcast joins so small tables are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(number: int) -> datetime:
    return datetime.fromordinal(datetime(2022, 1, 1).toordinal() + number)


def record(number: int, **overrides) -> dict:
    """Build a valid synthetic scraped record for document ``number``."""
    return {
        "record_id": number,
        "batch_id": 1,
        "received_at": day(900),
        "created_at": "2022-01-01",
        "title": f"Decreto {number}",
        "entity": "Faros",
        "external_link": f"https://example.org/{number}.pdf",
        **overrides,
    }


def regulation(number: int, **overrides) -> dict:
    """Build the stored regulation row that corresponds to ``record(number)``."""
    return {**record(number), "id": number, "created_at": day(0), **overrides}


def make_link(
    link_id: int, regulation_id: int | None, component_id: int | None = 7
) -> dict:
    return {
        "id": link_id,
        "regulations_id": regulation_id,
        "components_id": component_id,
    }


def _to_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark, name: str, rows):
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **tables) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def with_failing_link_inserts(store):
    """The same store, but every insert into its link table meets a made-up outage."""
    links = Mock(wraps=store.links)
    links.insert.side_effect = OSError("outage")
    return replace(store, links=links)


def get_file_mtimes(folder) -> dict[str, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*") if f.is_file()
    }


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns of a DataFrame as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def assert_same_rows(actual_df, expected: list[dict]) -> None:
    """Assert that a DataFrame has exactly the ``expected`` rows and duplicates, in any order."""
    actual_counts = Counter(tuple(row) for row in actual_df.collect())
    expected_counts = Counter(
        tuple(row[name] for name in actual_df.columns) for row in expected
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{actual_df.columns}: {len(extra)} surplus rows, such as {sorted(extra, key=str)[:3]}, "
        f"and {len(missing)} missing, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(actual_df, folder: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_sql(folder, sql)
    assert actual_df.columns == expected.column_names
    assert to_arrow_schema(actual_df.schema).types == expected.schema.types
    assert_same_rows(actual_df, expected.to_pylist())


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
