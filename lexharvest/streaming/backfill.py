"""Backfill a new stream with historical data from archived tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from lexharvest import filesystem
from lexharvest.primitives.relational import estimate_size_bytes
from lexharvest.sources.tables import read_table, repartition_small_scan, table_path
from lexharvest.streaming.folders import (
    MAX_BYTES_PER_TRIGGER,
    Schedule,
    read_folder_stream,
)
from lexharvest.workspace import new_scratch_path


class Backfill:
    """Replays all rows of the given tables, unchanged, through a stream in several micro-batches.

    Tables with enough files are streamed in place. Those with too few are first split into staged
    batches. After each batch lands, the query resumes from its checkpoint, processes the new files
    and stops, just as it does under a scheduler.

    Attributes:
        folder: a new scratch directory for staged batches, the checkpoint and, optionally, output.
    """

    def __init__(self, spark: SparkSession, num_batches: int = 3):
        self.folder = new_scratch_path(spark, "backfill")
        self._spark = spark
        self._deliveries = num_batches
        self._feeds: list[str] = []

    def stream_of(self, data_dir: str, name: str) -> DataFrame:
        """Return a streaming DataFrame that replays the table ``name`` from ``data_dir``."""
        df = read_table(self._spark, data_dir, name)
        if len(df.inputFiles()) >= self._deliveries:
            max_bytes = min(
                estimate_size_bytes(df) // self._deliveries + 1, MAX_BYTES_PER_TRIGGER
            )
            return read_folder_stream(
                self._spark, table_path(data_dir, name), df.schema, max_bytes
            )
        feed_dir = f"{self.folder}/feed-{len(self._feeds)}"
        self._feeds.append(feed_dir)
        batch_index = floor(rand(seed=len(self._feeds)) * self._deliveries)
        staged_df = repartition_small_scan(df).withColumn("delivery", batch_index)
        staged_df.write.parquet(f"{feed_dir}/due", partitionBy="delivery")
        filesystem.make_dirs(self._spark, f"{feed_dir}/arrived")
        return read_folder_stream(self._spark, f"{feed_dir}/arrived", df.schema)

    def run(self, start_query: Callable[[Schedule], StreamingQuery]) -> None:
        """Move each staged batch to its landing directory and run the query to completion."""
        for batch_index in range(self._deliveries if self._feeds else 1):
            for feed_dir in self._feeds:
                staged_path = f"{feed_dir}/due/delivery={batch_index}"
                if filesystem.exists(self._spark, staged_path):
                    filesystem.move(
                        self._spark, staged_path, f"{feed_dir}/arrived/{batch_index}"
                    )
            start_query(Schedule(f"{self.folder}/progress")).awaitTermination()
