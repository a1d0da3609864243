"""SparkSession setup with the recommended performance settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so keep it on disk rather than in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single load overflows the default codegen cache, and streams run a load per micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up unreferenced DataFrame checkpoints; streaming jobs create many of them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning small batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


def build_session(
    app_name: str = "lexharvest",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect performance, never results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless a size is already configured.

    Spark's default is 64 MB, and each worker holds several batches at once. The setting cannot be
    scoped to one function and is read only at execution time, so it stays set for the session.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
