"""Reporting queries and CSV exports. Exports return the rows read back from the written files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lexharvest.operators import gate, reports
from lexharvest.plans import export
from lexharvest.queries.inputs import stored_tables
from lexharvest.sinks.store import parquet_store
from lexharvest.sources.tables import read_table
from lexharvest.workspace import new_scratch_path

# Names of the id, title and components columns in each report.
_MAIN_COLUMNS = {
    export.REGULATIONS: ("id", "title", "component_ids"),
    export.COMPONENTS: ("component_id", "regulation_title", "components_id"),
}


def export_regulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all regulations, newest first, with their component count and component ids."""
    store = parquet_store(spark, data_dir)
    return export.export_regulations(store, new_scratch_path(spark, "export")).read()


def export_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all component links, newest first, with their regulation's title, entity and date."""
    store = parquet_store(spark, data_dir)
    return export.export_components(store, new_scratch_path(spark, "export")).read()


def export_both_limited(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Export the newest rows of both reports and return their main columns with row numbers."""
    exports = export.export(
        parquet_store(spark, data_dir), new_scratch_path(spark, "export"), limit
    )

    def read_main_columns(report: str) -> DataFrame:
        row_id, title, components = map(col, _MAIN_COLUMNS[report])
        report_df = exports[report].read(numbered=True)
        return report_df.select(
            lit(report).alias("report"),
            col("row_num").cast("int"),
            row_id.alias("id"),
            title.alias("title"),
            "entity",
            components.cast("string").alias("components"),
        )

    return reduce(DataFrame.unionByName, map(read_main_columns, exports))


def export_summary(
    spark: SparkSession, data_dir: str, limits: tuple[int, ...] = (0, 100)
) -> DataFrame:
    """Summarize the regulations export for each row limit, where 0 means unlimited."""
    regulations_df = read_table(spark, data_dir, "regulations")
    summary_dfs = [
        reports.export_summary(regulations_df, limit).select(
            lit(limit).alias("row_limit"), "*"
        )
        for limit in limits
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tables' row counts and the regulation count per entity, largest first."""
    return reports.build_store_overview(*stored_tables(spark, data_dir))


def latest_regulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently published regulations."""
    return reports.get_latest_regulations(
        read_table(spark, data_dir, "regulations")
    ).select(col("place").cast("int"), "id", "title", "entity", "gtype", "created_at")


def latest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten newest component links with their regulation's title and entity."""
    return reports.get_latest_links(*stored_tables(spark, data_dir)).select(
        col("place").cast("int"), "id", "title", "entity", "components_id"
    )


def last_ids_per_entity(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most recently inserted regulations for each entity."""
    latest_df = reports.get_last_inserted(
        read_table(spark, data_dir, "regulations"), limit
    )
    return latest_df.select("entity", "place", "id", "title", "created_at")


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest stored publication date, the watermark new content must exceed."""
    return gate.get_watermarks_with_counts(read_table(spark, data_dir, "regulations"))


def monthly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct documents each entity published per month, by type."""
    return reports.count_monthly_publications(
        read_table(spark, data_dir, "regulations")
    )
