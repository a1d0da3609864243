"""Read Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexharvest.primitives.relational import estimate_size_bytes
from lexharvest.schemas import TABLES

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: either a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Pages compress so well that a few megabytes can keep one core busy for seconds. Larger scans
    already have enough splits and are returned unchanged, so any shuffle is small.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= parallelism * _MIN_SPLIT_BYTES / 2:
        return df
    return df.repartition(parallelism)
