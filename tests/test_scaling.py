"""Tests for the query plan properties that determine performance on large and skewed tables."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from lexharvest import workspace
from lexharvest.primitives import relational
from lexharvest.queries import (
    crawls,
    dry_runs,
    estimates,
    extraction,
    reports,
    upkeep,
    validation,
)
from tests.support.tables import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        extraction.cells_to_records,
        extraction.fetch_listing_pages,
        validation.conform_handoff_records,
        validation.rule_change_impact,
        dry_runs.load_stats,
        dry_runs.load_preview,
        reports.export_summary,
        reports.store_overview,
        reports.monthly_publications,
        upkeep.link_integrity_audit,
        estimates.approx_known_key_filter,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, sample_dir, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        extraction.extraction_rejects,
        extraction.extract_from_page_files,
        crawls.new_content_check,
        crawls.ingest_funnel,
        crawls.record_sightings,
        dry_runs.merge_sources,
    ],
)
def test_pages_are_parsed_once(spark, sample_dir, query):
    assert plan_of(query(spark, sample_dir)).count("cut_pages(") == 1


def test_recorded_pages_are_shuffled_once_and_never_broadcast(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = plan_of(extraction.fetch_listing_pages(spark, sample_dir))
    assert "SortMergeJoin [run_id" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_filter_does_not_reevaluate_validation_checks(spark, sample_dir):
    assert plan_of(dry_runs.dedup_keep_first(spark, sample_dir)).count("https?://") == 1


def test_matching_prunes_store_scan_to_key_columns(spark, sample_dir):
    plan = plan_of(dry_runs.load_stats(spark, sample_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = {re.sub(r"#\d+L?", "", scan) for scan in scans}
    assert {"id,created_at,title,entity,external_link", "entity"} < columns
    assert not any("summary" in scan for scan in scans)


def test_audit_uses_at_most_five_file_scans(spark, sample_dir, monkeypatch):
    save_table_spy = Mock(wraps=workspace.save_table)
    monkeypatch.setattr("lexharvest.operators.audit.save_table", save_table_spy)
    audit_dfs = [
        upkeep.link_integrity_audit(spark, sample_dir),
        *save_table_spy.call_args.args,
    ]
    assert "".join(map(plan_of, audit_dfs)).count("FileScan") <= 5


def test_default_rules_use_no_python_udfs(spark, sample_dir):
    assert "Python" not in plan_of(validation.coerce_fields(spark, sample_dir))


def test_salted_lookup_distributes_unknown_hot_key(spark):
    skewed_df = spark.range(9000).withColumn("key", greatest("id", lit(3000)))
    lookup_df = spark.range(5000).select(col("id").alias("key"), lit(1).alias("value"))
    joined_df = relational.lookup_salted(
        skewed_df, lookup_df, ["key"], spread_by=["id"]
    )
    assert tuple(joined_df.agg(count("*"), F.sum("value")).first()) == (9000, 5000)
    (max_partition_rows,) = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < 1800


def test_per_entity_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = plan_of(reports.last_ids_per_entity(spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_distributes_hot_keys_without_changing_result(spark, how):
    id_col = col("id")
    join_key = (
        when(id_col < 9000, 1)
        .when(id_col < 18_000, None)
        .when(id_col < 27_000, 2)
        .otherwise(id_col)
    )
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (29_000, "c")], "key int, value string"
    )
    joined_df = relational.lookup(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert set(joined_df.collect()) == set(
        relational.lookup(skewed_df, lookup_df, ["key"], how).collect()
    )
    assert joined_df.count() == joined_df.select("id").distinct().count()
    (max_partition_rows,) = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < 6000


def test_aqe_skew_join_applies_to_lookup_against_aggregate(spark):
    skewed_df = spark.range(90_000).withColumn("key", least("id", lit(45_000)))
    joined_df = relational.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_thresholds):
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_prefilter_broadcasts_keys_only_within_limit(spark):
    df = spark.range(100)
    keys_df = spark.range(5)
    max_keys = relational.MAX_BROADCAST_KEYS
    filtered_df = relational.prefilter(df, keys_df, ["id"], max_keys)
    assert (
        "Exchange hashpartitioning" not in plan_of(filtered_df)
        and filtered_df.count() == 5
    )
    assert relational.prefilter(df, keys_df, ["id"], max_keys + 1) is df


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_dir(mock_spark)
