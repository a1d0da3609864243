"""Row numbering and running aggregates that avoid sending a large table or group to one task.

Spark processes each window partition in a single task. These functions instead range-partition
rows evenly, regardless of group size. Each partition is processed independently, and only one
subtotal per partition is carried forward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lexharvest.primitives.relational import long_array_literal, lookup
from lexharvest.workspace import checkpoint, checkpoint_and_count

Order = Sequence[Column | str]

# Largest acceptable n for orderBy().limit(n), which sends up to n rows from every task to a
# single task.
MAX_GATHERED_ROWS = 1000

# Up to this row count, a single-task sort is faster than sampling and range partitioning.
ONE_BLOCK_ROWS = 100_000


class NumberedRows(NamedTuple):
    """Consecutively numbered rows and their count."""

    rows: DataFrame
    total: int


def _range_partition_and_sort(rows: DataFrame, order: Order) -> DataFrame:
    """Sort rows, adding the partition id ``_block`` and a ``_position`` consecutive within it.

    Partition boundaries come from sampling. The checkpoint fixes them so that later stages and
    their retries see the same partitions.
    """
    position_cols = {
        "_block": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(position_cols))


def number_rows(
    rows: DataFrame, order: Order, name: str, after: int = 0, scanned: int | None = None
) -> NumberedRows:
    """Add consecutive row numbers by ``order`` as column ``name``, starting at ``after + 1``.

    Args:
        scanned: number of materialized rows read to produce ``rows``, if known.
    """
    if scanned is not None and scanned <= ONE_BLOCK_ROWS:
        single_partition = rows.coalesce(1).sortWithinPartitions(*order)
        row_number = monotonically_increasing_id() + (after + 1)
        return NumberedRows(
            *checkpoint_and_count(single_partition.withColumn(name, row_number))
        )
    partitioned = _range_partition_and_sort(rows, order)
    partition_stats = sorted(
        partitioned.groupBy("_block").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_block"] + 1 if partition_stats else 1)
    total = 0
    for single_partition, first_position, row_count in partition_stats:
        offsets[single_partition] = after + total + 1 - first_position
        total += row_count
    numbered = partitioned.withColumn(
        name, col("_position") + long_array_literal(offsets)[col("_block")]
    )
    return NumberedRows(numbered.drop("_block", "_position"), total)


def top_n(rows: DataFrame, order: Order, limit: int, name: str = "place") -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with a 1-based rank in column ``name``."""
    if limit > MAX_GATHERED_ROWS:
        return number_rows(rows, order, name).rows.filter(col(name) <= limit)
    # The result fits in one partition, so the generated ids are consecutive from 0.
    top_rows = (
        rows.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.withColumn(name, monotonically_increasing_id() + 1)


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, limit: int | None
) -> DataFrame:
    """Return each group's top ``limit`` rows (all if None) by ``order``, with 1-based ``place``."""
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit is not None and limit <= int(threshold):
        # Up to this threshold, Spark applies the limit in each task before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return rows.withColumn("place", row_number).filter(col("place") <= limit)
    ranked = with_preceding_aggregates(
        rows, group_cols, order, _ahead=(F.sum, lit(1))
    ).fillna({"_ahead": 0})
    if limit is not None:
        ranked = ranked.filter(col("_ahead") < limit)
    return ranked.withColumn("place", (col("_ahead") + 1).cast("int")).drop("_ahead")


def with_preceding_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Pass each aggregate as ``name=(function, value)``, where the function is ``F.sum``, ``F.min``
    or ``F.max``. The result is null for a group's first row.
    """
    partitioned = _range_partition_and_sort(rows, [*group_cols, *order])
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy("_block", *group_cols)
        .orderBy("_position")
        .rowsBetween(*frame)
    )

    subtotal_exprs = []
    carry_exprs = []
    merged_exprs = {}
    for name, (agg_func, value) in aggregates.items():
        carry_col = f"_carried_{name}"
        subtotal_exprs.append(agg_func(value).alias(carry_col))
        carry_exprs.append(
            agg_func(carry_col).over(preceding_partitions).alias(carry_col)
        )
        merged_exprs[name] = _MERGE_FUNCTIONS[agg_func](
            agg_func(value).over(preceding_rows), col(carry_col)
        )

    # At most one row per partition, since only its first group can start in an earlier partition.
    carried_aggregates = (
        partitioned.groupBy(*group_cols, "_block")
        .agg(*subtotal_exprs)
        .select(
            *group_cols,
            "_block",
            *carry_exprs,
            count("*").over(preceding_partitions).alias("_earlier"),
        )
        .filter(col("_earlier") > 0)
    )
    return (
        lookup(partitioned, broadcast(carried_aggregates), ["_block", *group_cols])
        .withColumns(merged_exprs)
        .select(*rows.columns, *aggregates)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}
