"""Backtest the new-content gate on past crawls: find missed documents and replay its decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    posexplode,
    when,
)

from lexharvest.functions.dates import lenient_timestamp
from lexharvest.operators.documents import (
    NATURAL_KEY,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.extraction import PAGE_ORDER
from lexharvest.operators.gate import (
    RUN_KEY,
    RUN_ORDER,
    NO_NEW_CONTENT,
    is_after_watermark,
    check_runs_for_new_content,
    content_check,
    filter_loadable_runs,
    filter_requested_records,
)
from lexharvest.operators.validation import coerce
from lexharvest.primitives.graph import find_reachable_nodes
from lexharvest.primitives.ordering import with_preceding_aggregates
from lexharvest.rules import RuleSet
from lexharvest.workspace import checkpoint


def _materialize_observations(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Checkpoint each record's position, dates, natural key and validity for the gate analyses."""
    dated_records = records.withColumn("newest_seen", lenient_timestamp("created_at"))
    columns = [
        "run_id",
        "page_num",
        *PAGE_ORDER,
        *NATURAL_KEY,
        "newest_seen",
        "is_valid",
    ]
    return checkpoint(coerce(dated_records, rules, flag="is_valid").select(columns))


def find_missed_documents(
    runs: DataFrame, records: DataFrame, regulations: DataFrame, rules: RuleSet
) -> DataFrame:
    """Find valid, unstored documents seen only by runs the gate skipped (same-day or backdated)."""
    observations = _materialize_observations(records, rules)
    checked_runs = check_runs_for_new_content(runs, observations, regulations)
    requested_records = filter_requested_records(
        checked_runs, observations.filter("is_valid"), "mark", "content_check"
    )
    documents = aggregate_by_document(
        requested_records,
        stored=get_stored_keys(regulations),
        always_shut=bool_and(col("content_check") == NO_NEW_CONTENT),
        mark=F.max("mark"),
        shut_runs=count_distinct("run_id"),
        first_run_id=F.min("run_id"),
    )
    missed = documents.filter(col("always_shut") & col("stored_id").isNull())
    return missed.select(*NATURAL_KEY, "mark", "shut_runs", "first_run_id")


def replay_runs(
    runs: DataFrame, records: DataFrame, regulations: DataFrame, rules: RuleSet
) -> DataFrame:
    """Replay the gate over the runs in order, updating the watermark after each load.

    Returns every run's ``mark_before``, ``content_check``, ``records_inserted`` and ``mark_after``.
    Once the runs that advance the watermark are known, the watermark is a running maximum, and
    each document is inserted by the first loadable run that saw it.
    """
    observations = _materialize_observations(records, rules)
    valid_records = filter_requested_records(runs, observations.filter("is_valid"))
    max_dates = valid_records.groupBy(RUN_KEY).agg(F.max("created_at").alias("reach"))
    run_stats = checkpoint(
        check_runs_for_new_content(runs, observations, regulations).join(
            max_dates, RUN_KEY, "left"
        )
    )

    advancing_runs = _find_watermark_advancing_runs(run_stats).withColumn(
        "_moves", lit(True)
    )
    new_watermark = when(col("_moves"), col("reach"))
    timeline = with_preceding_aggregates(
        run_stats.join(advancing_runs, "run_id", "left"),
        ["entity"],
        RUN_ORDER,
        _moved=(F.max, new_watermark),
    )
    watermark_before = greatest("mark", "_moved")
    checked_runs = timeline.select(
        *RUN_KEY,
        "started_at",
        "num_pages",
        watermark_before.alias("mark_before"),
        content_check(watermark_before).alias("content_check"),
        greatest(watermark_before, new_watermark).alias("mark_after"),
    )

    loaded = filter_requested_records(
        filter_loadable_runs(checked_runs),
        observations.filter("is_valid"),
        "started_at",
    )
    insert_counts = (
        aggregate_by_document(
            loaded.select(*NATURAL_KEY, *RUN_ORDER),
            RUN_ORDER,
            get_stored_keys(regulations),
        )
        .filter(col("stored_id").isNull())
        .groupBy("run_id")
        .agg(count("*").alias("records_inserted"))
    )
    return (
        checked_runs.join(insert_counts, "run_id", "left")
        .fillna({"records_inserted": 0})
        .select(
            *RUN_KEY, "mark_before", "content_check", "records_inserted", "mark_after"
        )
    )


def _find_watermark_advancing_runs(run_stats: DataFrame) -> DataFrame:
    """Find the runs that advance the watermark without iterating over an entity's runs.

    A run advances the watermark to its latest valid date (``reach``) if the watermark is below its
    threshold (``bar``): ``reach`` for a forced run, else the earlier of ``reach`` and ``newest_seen``.
    Either way the watermark is at least the threshold afterwards. So only runs whose threshold
    exceeds all earlier ones are candidates, and their thresholds increase over time.

    Each candidate defines an interval ``[bar, reach]``. A sweep line finds those whose threshold is
    in no earlier interval, which always advance the watermark. An advancing run's successor is the
    first candidate whose threshold is past its interval. Traversing these edges from the
    guaranteed runs finds all the others.
    """
    newest_seen = col("newest_seen")
    max_date = col("reach")
    threshold = when(col("force_scrape") | (newest_seen >= max_date), max_date).when(
        newest_seen < max_date, newest_seen
    )
    run_thresholds = run_stats.select(
        *RUN_KEY, "started_at", "reach", "mark", threshold.alias("bar")
    )
    candidates = with_preceding_aggregates(
        run_thresholds.filter(is_after_watermark(col("bar"), col("mark"))),
        ["entity"],
        RUN_ORDER,
        top=(F.max, "bar"),
    ).filter(is_after_watermark(col("bar"), col("top")))

    endpoints = candidates.select(
        *RUN_KEY, posexplode(array("bar", "reach")).alias("closes", "date")
    ).withColumn("opens", 1 - col("closes"))
    sweep_events = with_preceding_aggregates(
        endpoints,
        ["entity"],
        ["date", "closes", "run_id"],
        opened=(F.sum, "opens"),
        closed=(F.sum, "closes"),
    ).fillna(0, ["opened", "closed"])
    sweep_events = checkpoint(sweep_events)

    interval_starts = sweep_events.filter("opens = 1")
    no_prior_overlap = col("opened") == col("closed")
    overlapping = interval_starts.filter(~no_prior_overlap).select(
        "entity", "opened", "run_id"
    )
    successor_edges = (
        sweep_events.filter("closes = 1")
        .withColumnRenamed("run_id", "node")
        .join(
            overlapping.withColumnRenamed("run_id", "successor"), ["entity", "opened"]
        )
    )
    seed_nodes = interval_starts.filter(no_prior_overlap).select(
        col("run_id").alias("node")
    )
    return find_reachable_nodes(seed_nodes, successor_edges).toDF("run_id")
