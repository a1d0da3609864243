"""Storage for the regulations table and the regulation-to-component link table.

A store supports one writer at a time. Tables are append-only, with monotonically increasing ids.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DataType, StructType

from lexharvest import filesystem
from lexharvest.functions.dates import month_index
from lexharvest.primitives.ordering import NumberedRows
from lexharvest.primitives.relational import build_range_filter
from lexharvest.schemas import (
    INT,
    LINKS,
    REGULATIONS,
    conform_to_schema,
    empty_table,
    build_struct,
)
from lexharvest.sinks.footers import TableStats, FooterStatsTracker
from lexharvest.sources.tables import table_path
from lexharvest.workspace import checkpoint_and_count

REGULATIONS_PER_FILE = 1_000_000

# Spark cannot skip Parquet files on a TIMESTAMP_NTZ column, so also store the month as an integer.
_MONTH_COLUMN = "created_month"


def with_month(regulations: DataFrame) -> DataFrame:
    """Add the month column used for Parquet data skipping during loads."""
    return regulations.withColumn(_MONTH_COLUMN, month_index("created_at"))


class Table(Protocol):
    """An append-only table with monotonically increasing ids."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def read(self, after: int | None = None) -> DataFrame:
        """Return a snapshot of all rows, or only those with ids greater than ``after``.

        Later inserts do not affect the snapshot. A missing table is read as empty.
        """

    def read_near(self, records: DataFrame) -> DataFrame:
        """Return a superset of the existing rows that match ``records`` on ``created_at``."""

    def last_id(self) -> int:
        """Return the maximum id, or 0 if the table is empty."""

    def exceeds(self, threshold: int) -> bool:
        """Return whether the row count exceeds ``threshold``."""

    def restore(self, df: DataFrame) -> None:
        """Append rows with their existing ids. Later inserts continue from the maximum id."""

    def insert(
        self, numbered: NumberedRows, expected_last_id: int | None = None
    ) -> InsertResult:
        """Append rows by column name, assigning new ids in the order of their 1-based ``id``.

        Raises:
            ConcurrentWriteError: if the maximum id no longer matches ``expected_last_id``.
        """


class ConcurrentWriteError(RuntimeError):
    """Another writer appended rows after the job read the table. Rerun the job."""


def verify_last_id(table: Table, expected: int | None) -> int:
    """Check and return the maximum id. Detects most concurrent writes, but is not a lock."""
    actual = table.last_id()
    if expected not in (None, actual):
        raise ConcurrentWriteError(
            f"the highest id has moved from {expected} to {actual}"
        )
    return actual


@dataclass(frozen=True)
class InsertResult:
    """The result of inserting ``total`` rows, with ids in the range ``(after, last]``."""

    table: Table
    after: int = 0
    last: int = 0
    total: int = 0

    def read_back(self) -> DataFrame:
        """Read the inserted rows back from the table."""
        return self.table.read(self.after).filter(col("id") <= self.last)


@dataclass(frozen=True)
class Store:
    """The regulations table and its child table of component links."""

    regulations: Table
    links: Table

    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        self.regulations.create()
        self.links.create()


class _SparkTable(ABC):
    """Base class for tables that assign consecutive ids in Spark, continuing from the maximum."""

    schema: StructType

    @abstractmethod
    def _snapshot(self) -> DataFrame:
        """Return a snapshot of all current rows."""

    @abstractmethod
    def _extent(self) -> TableStats:
        """Return the current row count and maximum id."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df`` unchanged, by column name. Rows become visible only if the job succeeds."""

    def read(self, after: int | None = None) -> DataFrame:
        df = self._snapshot()
        return df if after is None else df.filter(col("id") > after)

    def read_near(self, records: DataFrame) -> DataFrame:
        return self.read().filter(
            build_range_filter(records, "created_at", month_index("created_at"))
        )

    def last_id(self) -> int:
        return self._extent().last_id or 0

    def exceeds(self, threshold: int) -> bool:
        return self._extent().rows > threshold

    def restore(self, df: DataFrame) -> None:
        self._append_clustered(*checkpoint_and_count(df))

    def insert(
        self, numbered: NumberedRows, expected_last_id: int | None = None
    ) -> InsertResult:
        after = verify_last_id(self, expected_last_id)
        self._append_clustered(
            numbered.rows.withColumn("id", col("id") + after), numbered.total
        )
        return InsertResult(self, after, after + numbered.total, numbered.total)

    def _append_clustered(self, df: DataFrame, row_count: int) -> None:
        """Append rows, clustering regulations by month and entity so loads can skip most files."""
        if "created_at" in self.schema.names:
            sort_cols = [_MONTH_COLUMN, "entity", "id"]
            num_files = row_count // REGULATIONS_PER_FILE + 1
            df = with_month(df)
            df = (
                df.coalesce(1)
                if num_files == 1
                else df.repartitionByRange(num_files, *sort_cols)
            )
            df = df.sortWithinPartitions(*sort_cols)
        if row_count:
            self.append(df)


@dataclass(frozen=True)
class ParquetTable(_SparkTable):
    """A table backed by a directory of Parquet files.

    Attributes:
        inherited: additional read-only paths whose rows are part of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    inherited: tuple[str, ...] = ()
    _footers: FooterStatsTracker = field(
        default_factory=FooterStatsTracker, init=False, compare=False
    )

    def _paths(self) -> tuple[str, ...]:
        own_paths = (self.path,) if filesystem.exists(self.spark, self.path) else ()
        return self.inherited + own_paths

    def branch(self, path: str) -> ParquetTable:
        """Return a shallow clone that appends to ``path``. No data is copied.

        The source table must not be appended to while the clone is in use.
        """
        return replace(self, path=path, inherited=self._paths())

    def create(self) -> None:
        if not self._paths():
            self.append(empty_table(self.spark, self.schema))

    def _snapshot(self, **extra_fields: DataType) -> DataFrame:
        paths = self._paths()
        schema = build_struct(self.schema, **extra_fields)
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_near(self, records: DataFrame) -> DataFrame:
        month = col(_MONTH_COLUMN)
        # Files from other writers have no month column and are scanned in full.
        month_filter = (
            build_range_filter(with_month(records), _MONTH_COLUMN, month)
            | month.isNull()
        )
        return (
            self._snapshot(**{_MONTH_COLUMN: INT})
            .filter(month_filter)
            .drop(_MONTH_COLUMN)
        )

    def _extent(self) -> TableStats:
        return self._footers.extent(self._snapshot())

    def append(self, df: DataFrame) -> None:
        schema = (
            build_struct(self.schema, **{_MONTH_COLUMN: INT})
            if _MONTH_COLUMN in df.columns
            else self.schema
        )
        conform_to_schema(df, schema).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class CatalogTable(_SparkTable):
    """A named table in the session's catalog, in any format that the catalog supports."""

    spark: SparkSession
    name: str
    schema: StructType
    format: str = "parquet"
    _footers: FooterStatsTracker = field(
        default_factory=FooterStatsTracker, init=False, compare=False
    )

    def create(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(
                self.name, source=self.format, schema=self.schema
            )

    def _snapshot(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return empty_table(self.spark, self.schema)
        # Every append refreshes a catalog table, so pin the snapshot to the current maximum id.
        df = conform_to_schema(self.spark.table(self.name), self.schema)
        return df.filter(col("id") <= lit(self._extent().last_id))

    def _extent(self) -> TableStats:
        if not self.spark.catalog.tableExists(self.name):
            return TableStats()
        df = self.spark.table(self.name)
        if self.format == "parquet":
            return self._footers.extent(df)
        return TableStats(*df.agg(count("*"), F.max("id")).first())

    def append(self, df: DataFrame) -> None:
        aligned_df = conform_to_schema(df, self.spark.table(self.name).schema)
        aligned_df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def catalog_store(
    spark: SparkSession, database: str, table_format: str = "parquet"
) -> Store:
    """Return a store backed by an existing ``database`` in the session's catalog."""
    return Store(
        CatalogTable(spark, f"{database}.regulations", REGULATIONS, table_format),
        CatalogTable(spark, f"{database}.regulations_component", LINKS, table_format),
    )


def parquet_store(
    spark: SparkSession, store_dir: str, copy_of: str | None = None
) -> Store:
    """Return a Parquet store in ``store_dir``, which need not exist yet.

    If ``copy_of`` is set, the result is a shallow clone of the store in that directory, which is
    never modified. This allows testing a job against a store of any size.
    """

    def build_table(name: str, schema: StructType) -> ParquetTable:
        base_table = ParquetTable(spark, table_path(copy_of or store_dir, name), schema)
        return base_table.branch(table_path(store_dir, name)) if copy_of else base_table

    return Store(
        build_table("regulations", REGULATIONS),
        build_table("regulations_component", LINKS),
    )
