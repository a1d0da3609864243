"""Read a Parquet table's row count and maximum id from footer statistics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Maximum number of footers read on the driver per call. Spark tasks handle any remaining files.
MAX_FOOTERS = 64


class TableStats(NamedTuple):
    """Row count and maximum ``id`` of a table. ``last_id`` is None if there are no ids."""

    rows: int = 0
    last_id: int | None = None

    def including(self, other: TableStats) -> TableStats:
        max_ids = [
            max_id for max_id in (self.last_id, other.last_id) if max_id is not None
        ]
        return TableStats(self.rows + other.rows, max(max_ids, default=None))


class FooterStatsTracker:
    """Tracks one table's statistics. Files are immutable, so each call reads only new footers."""

    def __init__(self) -> None:
        self._known: tuple[frozenset[str], TableStats] = (frozenset(), TableStats())

    def extent(self, df: DataFrame) -> TableStats:
        """Return the row count and maximum id. ``df`` must be a plain scan of the table."""
        files, (seen_files, stats) = _list_input_files(df), self._known
        if not seen_files <= files:
            seen_files, stats = frozenset(), TableStats()
        new_files = list(files - seen_files)
        footer_stats = [
            delta
            for uri in new_files[:MAX_FOOTERS]
            if (delta := _read_footer_stats(df.sparkSession, uri))
        ]
        for delta in footer_stats:
            stats = stats.including(delta)
        if len(footer_stats) < len(new_files):
            # The count reads no columns, and predicate pushdown skips files with only lower ids.
            higher_ids_df = (
                df if stats.last_id is None else df.filter(col("id") > stats.last_id)
            )
            delta = TableStats(
                df.count() - stats.rows, higher_ids_df.agg(F.max("id")).first()[0]
            )
            stats = stats.including(delta)
        self._known = (files, stats)
        return stats


def _list_input_files(df: DataFrame) -> frozenset[str]:
    """Return the input file URIs, fetched from the JVM in one call rather than one per file."""
    wrap_array = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray
    return frozenset(wrap_array(df._jdf.inputFiles()).mkString(" ").split())


def _read_footer_stats(spark: SparkSession, uri: str) -> TableStats | None:
    """Return a file's row count and maximum id, or None if its footer lacks ``id`` statistics."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    stats = TableStats()
    for row_group in footer.getBlocks():
        if row_count := row_group.getRowCount():
            id_column = next(
                (
                    c
                    for c in row_group.getColumns()
                    if c.getPath().toDotString() == "id"
                ),
                None,
            )
            if id_column is None or not id_column.getStatistics().hasNonNullValue():
                return None
            stats = stats.including(
                TableStats(row_count, id_column.getStatistics().genericGetMax())
            )
    return stats
