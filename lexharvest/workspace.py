"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lexharvest import filesystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"

Written = TypeVar("Written")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with tasks as threads in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lexharvest-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/lexharvest/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observed(
    write: Callable[[DataFrame], Written], rows: DataFrame, **aggregates: Column
) -> tuple[Written, dict[str, Any]]:
    """Return the result of ``write(rows)`` and the ``aggregates`` observed in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return write(rows.observe(observation, *metric_columns)), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    checkpointed_df, metrics = observed(checkpoint, rows, total=count("*"))
    return checkpointed_df, metrics["total"]


def save_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table, by default in the shared directory, and read it back.

    A checkpoint inherits the optimizer's size estimate, whereas a table reports its actual
    size. This lets a small table be broadcast without shuffling the store, and keeps an
    iterative self-join from squaring the estimate on every iteration.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Return the table at ``path``, computing and writing ``rows`` only if it does not exist.

    This lets a restarted job reuse a decision persisted by its first attempt.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    if not filesystem.exists(spark, path):
        staging_path = f"{path}-{uuid.uuid4().hex}"
        rows.write.parquet(staging_path)
        filesystem.move(spark, staging_path, path)
    return spark.read.schema(rows.schema).parquet(path)
