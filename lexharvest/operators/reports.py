"""Reports over the store's regulations and links tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    grouping,
    lit,
    min_by,
    nullif,
    repeat,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from lexharvest.functions.dates import format_timestamp
from lexharvest.functions.values import as_text
from lexharvest.operators.documents import NATURAL_KEY, aggregate_by_document
from lexharvest.operators.extraction import DECREE_TYPE_ID, RESOLUTION_TYPE_ID
from lexharvest.primitives.ordering import top_n, top_n_per_group, number_rows
from lexharvest.primitives.relational import lookup, prefilter, with_totals
from lexharvest.schemas import BOOLEAN
from lexharvest.workspace import checkpoint, checkpoint_and_count, save_table

# Report placeholders for a null summary and a null link.
NO_SUMMARY = "[Sin resumen]"
NO_LINK = "[Sin enlace]"

EXPORT_METRICS = ("total_rows", "distinct_entities", "first_date", "last_date")


def newest_first() -> list[Column]:
    """Return the report sort order for regulations: date descending with nulls first, then id."""
    return [desc_nulls_first("created_at"), asc("id")]


def get_latest_regulations(regulations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently published regulations, with their rank in ``place``."""
    return top_n(regulations, newest_first(), limit)


def join_links_to_parents(regulations: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join each link to its parent regulation, adding the title, entity and date."""
    parents_df = regulations.select(
        col("id").alias("regulations_id"), "title", "entity", "created_at"
    )
    keyed_links_df = links.filter(col("regulations_id").isNotNull())
    return lookup(
        keyed_links_df, parents_df, ["regulations_id"], "inner", spread_by=["id"]
    )


def get_latest_links(
    regulations: DataFrame, links: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the highest-id rows of ``join_links_to_parents``, with their rank in ``place``.

    Orphaned links are rare, so joining only the newest links is nearly always enough, and their
    parents can be found by a filtered scan without a shuffle. Falls back to joining both tables
    in full if that yields fewer than ``limit`` rows.
    """
    order_by = [desc("id")]
    candidate_limit = 2 * limit + 100
    candidates_df = checkpoint(top_n(links, order_by, candidate_limit).drop("place"))
    parent_ids_df = candidates_df.select(col("regulations_id").alias("id"))
    joined_df = join_links_to_parents(
        prefilter(regulations, parent_ids_df, ["id"], candidate_limit), candidates_df
    )
    latest_df, row_count = checkpoint_and_count(top_n(joined_df, order_by, limit))
    if row_count == limit:
        return latest_df
    return top_n(join_links_to_parents(regulations, links), order_by, limit)


def get_last_inserted(regulations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-id rows for each entity, with their rank in ``place``."""
    with_entity_df = regulations.filter(col("entity").isNotNull())
    return top_n_per_group(with_entity_df, ["entity"], [desc("id")], limit)


def with_components(regulations: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``link_count``, ``component_count`` and ascending, comma-separated ``component_ids``.

    Links are pre-aggregated by parent and component, and the list is expanded from those counts.
    This limits the collected array to one entry per component id, regardless of the link count.
    """
    component_id = col("components_id")
    component_counts = sort_array(
        collect_list(when(component_id.isNotNull(), struct(component_id, "n")))
    )
    expanded_ids = transform(
        component_counts,
        lambda entry: concat(
            repeat(concat(entry.components_id, lit(", ")), (entry.n - 1).cast("int")),
            entry.components_id,
        ),
    )
    link_stats_df = (
        links.groupBy(col("regulations_id").alias("id"), component_id)
        .agg(count("*").alias("n"))
        .groupBy("id")
        .agg(
            F.sum("n").alias("link_count"),
            F.sum(when(component_id.isNotNull(), col("n"))).alias("component_count"),
            nullif(array_join(expanded_ids, ", "), lit("")).alias("component_ids"),
        )
    )
    return regulations.join(link_stats_df, "id", "left").fillna(
        0, ["link_count", "component_count"]
    )


def select_regulations_for_export(
    regulations: DataFrame, limit: int | None = None
) -> DataFrame:
    """Select the latest ``limit`` regulations for export, or all if ``limit`` is 0 or None."""
    if not limit:
        return regulations
    return checkpoint(get_latest_regulations(regulations, limit).drop("place"))


def build_regulations_report(
    regulations: DataFrame, links: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Build the 13-column report of regulations with their components, newest first.

    ``at_most`` is a known upper bound on the number of regulations. If given, links are
    prefiltered to avoid shuffling those that belong to other regulations.
    """
    if at_most:
        regulation_ids_df = regulations.select(col("id").alias("regulations_id"))
        links = prefilter(links, regulation_ids_df, ["regulations_id"], at_most)
    return (
        with_components(regulations, links)
        .orderBy(*newest_first())
        .select(
            "id",
            "title",
            "entity",
            "gtype",
            format_timestamp(col("created_at")).alias("created_at"),
            format_timestamp(col("update_at")).alias("update_at"),
            as_text(col("is_active"), BOOLEAN).alias("is_active"),
            coalesce("external_link", lit(NO_LINK)).alias("external_link"),
            "rtype_id",
            coalesce("summary", lit(NO_SUMMARY)).alias("summary"),
            "classification_id",
            "component_count",
            "component_ids",
        )
    )


def components_report(
    regulations: DataFrame, links: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build the six-column report of links with their regulation, newest link first."""
    if limit:
        joined_df = get_latest_links(regulations, links, limit)
    else:
        joined_df = join_links_to_parents(regulations, links)
    return joined_df.orderBy(desc("id")).select(
        col("id").alias("component_id"),
        "regulations_id",
        "components_id",
        col("title").alias("regulation_title"),
        "entity",
        format_timestamp(col("created_at")).alias("regulation_date"),
    )


def compute_export_metrics(regulations: DataFrame) -> DataFrame:
    """Compute ``EXPORT_METRICS`` per ``gtype`` and overall (the ``is_total`` row) in one pass."""
    return regulations.rollup("gtype").agg(
        (grouping("gtype") == 1).alias("is_total"),
        count("*").alias("total_rows"),
        count_distinct("entity").alias("distinct_entities"),
        F.min("created_at").alias("first_date"),
        F.max("created_at").alias("last_date"),
    )


def summarize_export_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return ``gtype_rows`` for each non-null attachment type, alongside the overall metrics."""
    by_gtype_df = metrics_df.filter(col("gtype").isNotNull())
    counts_df = by_gtype_df.select("gtype", col("total_rows").alias("gtype_rows"))
    return with_totals(counts_df, metrics_df.filter("is_total").select(*EXPORT_METRICS))


def export_summary(regulations: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the ``summarize_export_metrics`` output for an export with the given ``limit``."""
    return summarize_export_metrics(
        save_table(
            compute_export_metrics(select_regulations_for_export(regulations, limit))
        )
    )


def build_store_overview(regulations: DataFrame, links: DataFrame) -> DataFrame:
    """Rank entities by descending row count in ``place``, and add both tables' total row counts."""
    counts_df = regulations.groupBy("entity").agg(count("*").alias("regulation_count"))
    order_by = [desc("regulation_count"), asc_nulls_last("entity")]
    return number_rows(counts_df, order_by, "place").rows.withColumns(
        {
            "place": col("place").cast("int"),
            "total_regulations": regulations.agg(count("*")).scalar(),
            "total_components": links.agg(count("*")).scalar(),
        }
    )


def count_monthly_publications(regulations: DataFrame) -> DataFrame:
    """Count distinct documents per entity and month, by type, with a running total per entity."""
    rtype = col("rtype_id")
    monthly_counts_df = (
        aggregate_by_document(
            regulations.select(*NATURAL_KEY, "id", rtype), rtype_id=min_by(rtype, "id")
        )
        .groupBy(
            "entity",
            trunc(col("created_at").cast("date"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("documents"),
            count_if(rtype == RESOLUTION_TYPE_ID).alias("resolutions"),
            count_if(rtype == DECREE_TYPE_ID).alias("decrees"),
            count_if(
                rtype.isNull() | ~rtype.isin(RESOLUTION_TYPE_ID, DECREE_TYPE_ID)
            ).alias("other_types"),
        )
    )
    # Window partitions stay small because each entity has only one row per month.
    cumulative_window = Window.partitionBy("entity").orderBy(
        asc_nulls_first("month_start")
    )
    return monthly_counts_df.withColumn(
        "cumulative_documents", F.sum("documents").over(cumulative_window)
    )
