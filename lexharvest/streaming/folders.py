"""Read Parquet landing directories as streams and start streaming queries over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexharvest import filesystem
from lexharvest.schemas import LONG, build_struct
from lexharvest.sinks.store import ParquetTable

MAX_BYTES_PER_TRIGGER = 64 << 30


def read_folder_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream files from ``source_dir`` recursively, up to about ``max_bytes`` per trigger."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


@dataclass(frozen=True)
class Schedule:
    """A streaming query's trigger and the checkpoint location it resumes from after a restart.

    Attributes:
        interval: the processing-time trigger interval, such as ``"5 minutes"``. If unset, the
            query processes all available files and then stops.
    """

    progress_dir: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
            .start()
        )

    def start_each(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, bool], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a flag indicating whether it is a replay.

        A single empty marker directory, renamed for each new batch, tracks this across crashes.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            marker, previous_marker = (
                f"{self.progress_dir}/begun/{n}" for n in (batch_id, batch_id - 1)
            )
            is_replay = filesystem.exists(spark, marker)
            if not is_replay and filesystem.exists(spark, previous_marker):
                filesystem.move(spark, previous_marker, marker)
            filesystem.make_dirs(spark, marker)
            handler(batch_df, is_replay)

        return self.start(stream_df.writeStream.foreachBatch(process_batch))


@dataclass(frozen=True)
class RunningTotals:
    """A streaming aggregate grouped by ``keys`` and persisted as a Parquet changelog.

    There is no watermark, because late rows must always be counted. Each micro-batch appends only
    its updated groups with an increasing version, and reads return the latest version per group.
    Replaying a batch after a failure appends the same rows again without changing the result.
    """

    aggregate: DataFrame
    keys: tuple[str, ...]
    path: str

    @property
    def _changes(self) -> ParquetTable:
        schema = build_struct(self.aggregate.schema, version=LONG)
        return ParquetTable(self.aggregate.sparkSession, self.path, schema)

    def start(self, schedule: Schedule) -> StreamingQuery:
        changelog = self._changes

        def append_updates(updates_df: DataFrame, batch_id: int) -> None:
            changelog.append(updates_df.withColumn("version", lit(batch_id)))

        return schedule.start(
            self.aggregate.writeStream.outputMode("update").foreachBatch(append_updates)
        )

    def current(self) -> DataFrame:
        """Return the aggregate over all data processed so far."""
        values = struct(
            *[name for name in self.aggregate.columns if name not in self.keys]
        )
        latest = max_by(values, "version").alias("_latest")
        return (
            self._changes.read()
            .groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "_latest.*")
        )
