"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count
from math import isqrt
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from lexharvest import filesystem
from lexharvest.primitives.relational import long_array_literal
from lexharvest.sources.tables import table_path
from lexharvest.workspace import new_scratch_path

# Approximate number of Arrow bytes that a task converts to Python objects at a time.
_MAX_BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def save(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back, so the data survives executor loss.

    ``path`` defaults to a new path in the shared scratch directory. Upstream shuffle files will not
    be read again, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(rows.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint if one exists; otherwise save and return ``compute()``.

    Each attempt writes to its own subdirectory, so no deletes or directory renames are needed.
    """
    for attempt in count(1):
        path = f"{checkpoint_dir}/attempt-{attempt}"
        if not filesystem.exists(spark, path):
            return save(compute(), path)
        if filesystem.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary so even invalid UTF-8 can be passed to Python. Nulls become empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string").cast("binary"), lit(b""))


def doc_key() -> Column:
    """Build the key ``doc``, which identifies a document even with a null or duplicate id."""
    return struct("doc_id", F.hash("text").alias("text_hash")).alias("doc")


def get_column_ddl(rows: DataFrame, col_name: str) -> str:
    """Return a column's name and type as a DDL fragment for use in an output schema."""
    return f"{col_name} {rows.select(col_name).schema[0].dataType.simpleString()}"


def pack_row() -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def row_hash() -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return xxhash64(struct("*").cast("string"))


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any with the same name."""
    temp_col = f"added_{uuid4().hex}"
    values = struct(*(value.alias(name) for name, value in columns.items()))
    unpacked_df = rows.select("row.*", values.alias(temp_col))
    return unpacked_df.withColumns(
        {name: col(temp_col)[name] for name in columns}
    ).drop(temp_col)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of roughly ``_MAX_BATCH_BYTES``."""
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * _MAX_BATCH_BYTES // max(batch.nbytes, 1)
        )
        for offset in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(offset, rows_per_slice)


def as_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results, using Arrow batches."""
    output_schema = arrow_schema(schema)

    def expand_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield to_record_batch(
                [out_row for row in as_tuples(batch) for out_row in func(*row)],
                output_schema,
            )

    return rows.mapInArrow(expand_rows, schema)


def map_text_bytes(
    func: Callable[[bytes], object], result_type: str, col_name: str = "text"
) -> Column:
    """Apply ``func`` to the bytes of each value in a text column, using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return map_texts(to_utf8_bytes(col_name))


def count_by_group(rows: DataFrame, group_col: Column | str) -> dict[int, int]:
    """Collect the row count for each value of a low-cardinality column."""
    return dict(rows.groupBy(group_col).count().collect())


def rank_in_groups(
    rows: DataFrame,
    group_col: str,
    group_counts: Mapping[int, int],
    row_key: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a zero-based row number per group, in an order determined by ``row_key``.

    A group of n rows is hashed into about sqrt(n) buckets that are numbered independently, so only
    the bucket counts go through a single task. The numbering depends only on the data and is
    therefore deterministic across retries.

    Args:
        group_counts: the ``count_by_group`` result for ``group_col``, a column of small
            non-negative integers.
    """
    group_ids = range(max(group_counts, default=0) + 1)
    num_buckets = long_array_literal(
        [isqrt(group_counts.get(group_id, 0)) + 1 for group_id in group_ids]
    )[col(group_col).cast("int")]
    bucketed_df = rows.select(
        pack_row(),
        col(group_col).alias("group"),
        row_key.alias("identity"),
        num_buckets.alias("lanes"),
    ).withColumn("lane", pmod(xxhash64("identity"), "lanes"))
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("lane"))
    offsets_df = (
        bucketed_df.groupBy("group", "lane")
        .count()
        .withColumn("ahead", running_count - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("group", "lane").orderBy("identity")
    )
    ranked_df = bucketed_df.withColumn("place", rank_in_bucket).join(
        offsets_df, ["group", "lane"]
    )
    # Return the window's partition key so that later filters on the group push down to the scan.
    return unpack_row(
        ranked_df,
        **{group_col: col("group"), output_col: col("ahead") + col("place") - 1},
    )
