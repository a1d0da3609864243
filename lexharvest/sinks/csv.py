"""Reports as directories of UTF-8 CSV files, compatible with spreadsheets and CSV libraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id
from pyspark.sql.types import StructType

from lexharvest.primitives.ordering import number_rows

# Use RFC 4180 quoting instead of Spark's backslash escapes; preserve whitespace and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a new directory of CSV files. Reading them in filename order preserves row order.

    Nulls and empty strings are both written as empty fields. ``single_file`` coalesces to one
    partition and is intended for small reports.
    """
    rows = rows.coalesce(1) if single_file else rows
    rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``. Empty fields are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_csv_numbered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read with ``read_csv`` and add a 1-based ``row_num``, ordered by file and row position."""
    df = read_csv(spark, path, schema).withColumns(
        {"_file": col("_metadata.file_name"), "_line": monotonically_increasing_id()}
    )
    order_by = [length("_file"), "_file", "_line"]
    return number_rows(df, order_by, "row_num").rows.drop("_file", "_line")
