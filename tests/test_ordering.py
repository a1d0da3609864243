"""Tests for row numbering and running aggregates across partitions, against a Python reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from lexharvest.primitives import ordering
from tests.support.tables import CLUSTER_LIKE_SETTINGS, settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def rows() -> list[tuple]:
    """Return rows sorted by the first column, skewed toward one hot key and the null key."""
    rng = Random(1)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    values = [None, *range(-9, 9)]
    return [(n * n, rng.choice(groups), rng.choice(values)) for n in range(600)]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(
        Random(2).sample(rows, len(rows)), "n long, g string, v long"
    )


def test_row_numbers_are_consecutive_across_partitions(table, rows):
    numbered = ordering.number_rows(table, [desc("n")], "id", after=2**40)
    expected = list(enumerate([n for n, *_ in reversed(rows)], 2**40 + 1))
    assert (collect_sorted_tuples(numbered.rows, "id", "n"), numbered.total) == (
        expected,
        len(rows),
    )


def test_number_rows_handles_empty_input(table):
    numbered = ordering.number_rows(table.filter("n < 0"), ["n"], "id")
    assert (numbered.rows.collect(), numbered.total) == ([], 0)


@pytest.mark.parametrize("gathered", [10, 1000])
@pytest.mark.parametrize("limit", [250, 900])
def test_top_n_with_each_strategy(table, rows, monkeypatch, gathered, limit):
    monkeypatch.setattr(ordering, "MAX_GATHERED_ROWS", gathered)
    expected = list(enumerate([n for n, *_ in rows[:limit]], 1))
    assert (
        collect_sorted_tuples(ordering.top_n(table, ["n"], limit), "place", "n")
        == expected
    )


def test_top_n_when_optimizer_eliminates_limit(spark):
    ranked_df = ordering.top_n(spark.range(50), [desc("id")], 100)
    assert collect_sorted_tuples(ranked_df, "place", "id") == [
        (n + 1, 49 - n) for n in range(50)
    ]


@pytest.mark.parametrize("limit", [5, 100, None])
def test_top_n_per_group_with_each_strategy(spark, table, rows, limit):
    ranks, expected = Counter(), []
    for n, group, _ in rows:
        ranks[group] += 1
        if ranks[group] <= (limit or len(rows)):
            expected.append((n, ranks[group]))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        ranked_df = ordering.top_n_per_group(table, ["g"], ["n"], limit)
        assert collect_sorted_tuples(ranked_df, "n", "place") == expected


def test_running_aggregates_carry_across_partitions(table, rows):
    expected = []
    for n, group, _ in rows:
        preceding = [v for m, g, v in rows if m < n and g == group and v is not None]
        expected.append(
            (n, *(f(preceding) if preceding else None for f in (sum, min, max)))
        )
    result_df = ordering.with_preceding_aggregates(
        table, ["g"], ["n"], total=(F.sum, "v"), low=(F.min, "v"), high=(F.max, "v")
    )
    assert collect_sorted_tuples(result_df, "n", "total", "low", "high") == expected


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(8000).withColumn("g", col("id") < 0)
    result_df = ordering.with_preceding_aggregates(
        df, ["g"], ["id"], total=(F.sum, "id")
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result_df.select(spark_partition_id(), "total").collect()
    )
    assert max(partition_sizes.values()) < 4000
