"""Crawl history analytics: document changes, site changes and crawler health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from lexharvest.operators.documents import (
    NATURAL_KEY,
    normalize_key,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.extraction import (
    DEFAULT_EXTRACTION,
    ExtractionSettings,
    build_record_fields,
    validate_cells,
)
from lexharvest.operators.gate import RUN_KEY, RUN_ORDER
from lexharvest.operators.validation import coerce
from lexharvest.primitives.ordering import with_preceding_aggregates
from lexharvest.primitives.relational import lookup
from lexharvest.rules import RuleSet
from lexharvest.sources.listings import is_successful_page, parse_listings
from lexharvest.workspace import checkpoint

OBSERVATION_ORDER = ("fetched_at", "page_id", "row_num")


def add_run_totals(page_summaries: DataFrame) -> DataFrame:
    """Add per-run ``running_total`` and ``run_total`` to the output of ``summarize_pages``."""
    pages = checkpoint(page_summaries)
    totals = pages.groupBy("run_id").agg(F.sum("records_kept").alias("run_total"))
    cumulative = with_preceding_aggregates(
        lookup(pages, totals, ["run_id"], spread_by=["page_id"]),
        ["run_id"],
        ["page_num", "page_id"],
        earlier=(F.sum, "records_kept"),
    )
    running_total = coalesce("earlier", lit(0)) + col("records_kept")
    return cumulative.select(
        *pages.columns, running_total.alias("running_total"), "run_total"
    )


def detect_layout_breaks(runs: DataFrame, page_summaries: DataFrame) -> DataFrame:
    """Detect site redesigns: an entity's consecutive runs that found rows but extracted no records.

    Runs that found no rows give no information about the layout and are ignored.
    """
    run_stats = page_summaries.groupBy(RUN_KEY).agg(
        F.sum("rows_found").alias("rows_found"),
        (F.sum("records_kept") == 0).alias("broken"),
    )
    is_broken = col("broken")
    runs_with_rows = runs.select(*RUN_KEY, "started_at").join(
        run_stats.filter(col("rows_found") > 0), RUN_KEY
    )
    # Gaps and islands: a broken streak and its recovery run have the same count of prior healthy runs.
    healthy_flag = (~is_broken).cast("int")
    numbered_runs = with_preceding_aggregates(
        runs_with_rows, ["entity"], RUN_ORDER, stretch=(F.sum, healthy_flag)
    )
    return (
        numbered_runs.groupBy("entity", coalesce("stretch", lit(0)))
        .agg(
            F.min(when(is_broken, struct(*RUN_ORDER))).alias("first"),
            count_if(is_broken).alias("broken_runs"),
            F.sum(when(is_broken, col("rows_found"))).alias("rows_lost"),
            F.max(when(~is_broken, col("started_at"))).alias("recovered_at"),
        )
        .filter(col("broken_runs") > 0)
        .select(
            col("first.run_id").alias("first_run_id"),
            "entity",
            col("first.started_at").alias("broken_since"),
            "broken_runs",
            "rows_lost",
            "recovered_at",
        )
    )


def build_document_history(valid_records: DataFrame) -> DataFrame:
    """Summarize each document's history from the valid records of multiple crawls.

    Records are first pre-aggregated in parallel to one row per document and summary, and one per
    document and run. The summary rows also hold the timestamps and counts, which avoids a third
    grouping set that would duplicate a summary.
    """
    is_summary_group = grouping("summary") == 0
    pre_aggregated = (
        normalize_key(valid_records)
        .groupingSets(
            [[*NATURAL_KEY, "summary"], [*NATURAL_KEY, "run_id"]],
            *NATURAL_KEY,
            "summary",
            "run_id",
        )
        .agg(
            count_if(is_summary_group).alias("seen"),
            F.min(when(is_summary_group, col("fetched_at"))).alias("first"),
            F.max(when(is_summary_group, struct(*OBSERVATION_ORDER, "run_id"))).alias(
                "last"
            ),
        )
    )
    documents = aggregate_by_document(
        pre_aggregated,
        first_seen=F.min("first"),
        sightings=F.sum("seen"),
        run_count=count("run_id"),
        summary_versions=count("summary"),
        latest=F.max(struct("last", "summary")),
    )
    return documents.select(
        *NATURAL_KEY,
        "first_seen",
        col("latest.last.fetched_at").alias("last_seen"),
        "sightings",
        "run_count",
        "summary_versions",
        col("latest.summary").alias("latest_summary"),
    )


def count_listing_changes(runs: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Count per run the documents that ``appeared``, ``stayed`` and ``vanished`` since the previous run.

    Each record is counted towards both its own run and the next one, which avoids a self-join
    of the records.
    """
    ordered_runs = with_preceding_aggregates(
        runs.select(*RUN_KEY, "started_at"),
        ["entity"],
        RUN_ORDER,
        last=(F.max, struct(*RUN_ORDER)),
    )
    run_pairs = checkpoint(
        ordered_runs.select(*RUN_KEY, col("last.run_id").alias("previous_run_id"))
    )
    comparison_runs = run_pairs.select(
        col("run_id").alias("compared"),
        "entity",
        explode(array("run_id", "previous_run_id")).alias("run_id"),
    )
    is_current_run = col("run_id") == col("compared")
    in_current = col("now")
    in_previous = col("before")
    observations = checkpoint(
        normalize_key(valid_records).select("run_id", *NATURAL_KEY).distinct()
    )
    counts = (
        lookup(
            observations,
            comparison_runs.dropna(),
            RUN_KEY,
            "inner",
            spread_by=NATURAL_KEY,
        )
        .groupBy("compared", *NATURAL_KEY)
        .agg(
            bool_or(is_current_run).alias("now"),
            bool_or(~is_current_run).alias("before"),
        )
        .groupBy(col("compared").alias("run_id"))
        .agg(
            count_if(~in_previous).alias("appeared"),
            count_if(in_current & in_previous).alias("stayed"),
            count_if(~in_current).alias("vanished"),
        )
    )
    return run_pairs.join(counts, "run_id", "left").fillna(
        0, ["appeared", "stayed", "vanished"]
    )


def count_new_documents_by_depth(
    pages: DataFrame, valid_records: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Count unstored documents (``finds``) by the entity and page number where they were first seen."""
    depth_key = ["entity", "page_num"]
    observations = checkpoint(
        valid_records.select(*NATURAL_KEY, *OBSERVATION_ORDER, "page_num")
    )
    new_document_counts = (
        aggregate_by_document(
            observations, OBSERVATION_ORDER, get_stored_keys(regulations)
        )
        .groupBy(depth_key)
        .agg(count_if(col("stored_id").isNull()).alias("finds"))
    )
    counts = (
        pages.groupBy(depth_key)
        .agg(count("*").alias("page_count"))
        .join(
            observations.groupBy(depth_key).agg(count("*").alias("valid")),
            depth_key,
            "left",
        )
        .join(new_document_counts, depth_key, "left")
        .fillna(0, ["valid", "finds"])
    )
    # Window partitions are bounded by the listing length: an entity has one row per page number.
    entity_window = Window.partitionBy("entity")
    running_total = F.sum("finds").over(entity_window.orderBy("page_num"))
    return counts.withColumn(
        "cumulative_share",
        try_divide(running_total, F.sum("finds").over(entity_window)),
    )


def compute_ingestion_funnel(
    pages: DataFrame,
    agencies: DataFrame,
    regulations: DataFrame,
    rules: RuleSet,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Count each entity's pages and listing rows by ingestion outcome, parsing the pages once."""
    validated_cells = validate_cells(parse_listings(pages, settings.layout), settings)
    records = build_record_fields(validated_cells, agencies, "fetched_at", settings)
    # A rule may null the entity, but the row must still be attributed to its source site.
    typed_records = coerce(
        records.withColumn("site", col("entity")), rules, flag="passes"
    )
    is_extracted = col("reject_reason").isNull()
    rows = typed_records.withColumns(
        {"entity": col("site"), "is_extracted": is_extracted}
    )
    documents = aggregate_by_document(
        rows,
        stored=get_stored_keys(regulations),
        extracted=count_if("is_extracted"),
        valid=count_if(col("is_extracted") & col("passes")),
    )
    valid_count = col("valid")
    is_new = col("stored_id").isNull() & (valid_count > 0)
    row_counts = documents.groupBy("entity").agg(
        F.sum("copies").alias("rows_found"),
        F.sum("extracted").alias("extracted"),
        F.sum(valid_count).alias("valid"),
        F.sum(when(~is_new, valid_count)).alias("stored_duplicates"),
        F.sum(when(is_new, valid_count - 1)).alias("batch_duplicates"),
        count_if(is_new).alias("new_records"),
    )
    page_counts = pages.groupBy("entity").agg(
        count("*").alias("page_count"),
        count_if(~is_successful_page()).alias("failed_pages"),
    )
    return page_counts.join(row_counts, "entity", "left").fillna(0)
