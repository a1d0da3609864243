"""Filter and join helpers for expensive expressions, skewed keys and large tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    call_function,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum number of literals in an isin filter.
MAX_ISIN_VALUES = 200

# Maximum number of ranges in a filter, and of buckets collected to compute them.
MAX_RANGES = 16
MAX_BUCKETS = 5000

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 1000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a scan) without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Catalyst pushes a plain filter below the projection by inlining the column expressions,
    so every regex would run twice, or more in a chain of stages. A generator that yields
    zero or one row is equivalent to a filter but is not pushed down.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return rows.select("*", filter_generator.alias("_kept")).drop("_kept")


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal, sent to the JVM in one call instead of per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def find_frequent_values(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """Find every non-null ``value`` that occurs in at least ``share`` of the rows.

    The result includes ``estimated_rows`` and the exact ``total_rows``. It may contain less
    frequent values, but none below half of ``share``. Each task sends one fixed-size sketch with
    an error under a quarter of ``share``, and the threshold is midway between the two bounds.
    """
    k = ceil(2 / share)
    max_items_tracked = ceil(20 / share)
    top_k = call_function("approx_top_k", value, lit(k), lit(max_items_tracked))
    return (
        rows.agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("value", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], num_partitions: int
) -> list[int]:
    """Return hashes of the keys frequent enough to fill a partition (at most about 1,300)."""
    frequent = find_frequent_values(
        rows, xxhash64(*on), share=1 / min(num_partitions, 1000)
    )
    return [
        row.value for row in frequent.collect() if row.estimated_rows >= MIN_HOT_ROWS
    ]


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the auto-broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` without skew.

    The join condition is null-safe. This also gives an aggregated ``table`` its own shuffle,
    which adaptive query execution (AQE) needs in order to split a skewed partition.

    Args:
        spread_by: columns that vary within a key, used to compute the salt. If given, and the
            join needs a shuffle, a first pass over ``rows`` detects hot keys. Their rows are
            salted across all partitions and the matching lookup rows are replicated per salt.
            AQE alone detects skew by compressed size, and repeated keys compress to almost nothing.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        spread_by
        and not _will_be_broadcast(table)
        and (hot_hashes := _find_hot_keys(rows, on, num_partitions))
    ):
        # Hashes depend on the data type, so cast the join keys to the same types on both sides.
        join_keys = [col(name).cast(rows.schema[name].dataType) for name in on]
        num_salts = when(
            array_contains(long_array_literal(hot_hashes), xxhash64(*join_keys)),
            4 * num_partitions,
        ).otherwise(1)
        rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
        table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        return lookup(rows, table, [*on, "_salt"], how).drop("_salt")
    aliases = {name: f"_matched_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_salted(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    num_salts: int = 64,
) -> DataFrame:
    """Run a salted left ``lookup`` on a stream, where hot keys cannot be detected in advance.

    Unless ``table`` will be broadcast, every key is salted and each lookup row is replicated
    ``num_salts`` times.
    """
    if _will_be_broadcast(table):
        return lookup(rows, table, on)
    rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    table = table.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
    return lookup(rows, table, [*on, "_salt"]).drop("_salt")


def prefilter(
    table: DataFrame, batch: DataFrame, on: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Drop most rows of a large ``table`` whose key is not in ``batch``, during the scan.

    The broadcast semi join avoids shuffling the whole store for a small batch. Only hashes are
    broadcast, so an exact key comparison must follow. If ``batch_row_count`` exceeds
    ``MAX_BROADCAST_KEYS``, ``table`` is returned unfiltered.
    """
    if batch_row_count > MAX_BROADCAST_KEYS:
        return table
    key_hashes = broadcast(batch.select(xxhash64(*on).alias("_wanted")))
    return table.join(key_hashes, xxhash64(*on) == col("_wanted"), "left_semi")


def collect_distinct_if_few(rows: DataFrame, name: str) -> list | None:
    """Collect a column's distinct values for ``isin``; return None if too many or any is null."""
    values = [
        value for (value,) in rows.select(name).distinct().take(MAX_ISIN_VALUES + 1)
    ]
    return None if len(values) > MAX_ISIN_VALUES or None in values else values


def build_range_filter(rows: DataFrame, name: str, bucket: Column) -> Column:
    """Build a predicate of a few ranges covering every value of column ``name`` in ``rows``.

    Unlike a join, the predicate is pushed down to the scan, which can skip files using their
    statistics. Each range spans consecutive ``bucket`` IDs, which must increase with the value.
    Falls back to a single range if there are more than ``MAX_BUCKETS`` buckets.
    """
    column = col(name)
    data_type = rows.schema[name].dataType
    bounds = [F.min(column).cast("string"), F.max(column).cast("string")]
    buckets = rows.groupBy(bucket).agg(*bounds).take(MAX_BUCKETS + 1)
    if len(buckets) > MAX_BUCKETS:
        buckets = rows.groupBy(when(column.isNotNull(), 0)).agg(*bounds).collect()
    non_null_buckets = sorted(row for row in buckets if row[0] is not None)
    null_condition = (
        column.isNull() if len(non_null_buckets) < len(buckets) else lit(False)
    )
    if not non_null_buckets:
        return null_condition
    bucket_ids, mins, maxes = zip(*non_null_buckets)
    gaps = [(bucket_ids[i] - bucket_ids[i - 1], i) for i in range(1, len(bucket_ids))]
    split_indices = sorted(
        i for width, i in nlargest(MAX_RANGES - 1, gaps) if width > 1
    )
    ranges = [
        column.between(
            lit(mins[start]).cast(data_type), lit(maxes[end - 1]).cast(data_type)
        )
        for start, end in pairwise([0, *split_indices, len(bucket_ids)])
    ]
    return reduce(or_, ranges, null_condition)


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` to every row using a scalar subquery."""
    totals_struct = totals.select(struct("*")).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")
