"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pyarrow.parquet as pq

from lexharvest.operators.estimates import KeyBloomFilter
from lexharvest.queries import estimates, validation_sql
from lexharvest.sources.tables import read_table
from tests.support.by_hand import FIELD_TYPES, key_of, validate_records
from tests.support.model import group_by
from tests.support.tables import read_rows, run_sql, settings


def read_valid_records(data_dir: str) -> list[dict]:
    return validate_records(read_rows(data_dir, "scraped_records"))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    stored_by_entity = group_by(read_rows(data_dir, "regulations"), "entity")
    batch_by_entity = group_by(read_valid_records(data_dir), "entity")
    actual = estimates.approx_distinct_keys(spark, data_dir).collect()
    assert sorted(row.entity for row in actual) == sorted(
        {*stored_by_entity, *batch_by_entity} - {None}
    )
    for entity, stored_count, batch_count, *approx_counts in actual:
        stored_rows = stored_by_entity[entity]
        batch_rows = batch_by_entity[entity]
        assert (stored_count, batch_count) == (len(stored_rows), len(batch_rows))
        for estimate, rows in zip(
            approx_counts,
            [stored_rows, batch_rows, stored_rows + batch_rows],
            strict=True,
        ):
            exact = len(set(map(key_of, rows)))
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(map(key_of, read_rows(data_dir, "regulations")))
    keys_by_id = {row["record_id"]: row["key"] for row in read_valid_records(data_dir)}
    actual = estimates.approx_known_key_filter(spark, data_dir).collect()
    assert sorted(row.record_id for row in actual) == sorted(keys_by_id)
    positives = {keys_by_id[row.record_id] for row in actual if row.maybe_stored}
    negatives = {
        keys_by_id[row.record_id] for row in actual if row.maybe_stored is False
    }
    assert positives | negatives == set(keys_by_id.values())
    assert not negatives & (stored_keys | positives)
    assert len(positives - stored_keys) <= max(
        5, 0.02 * len(set(keys_by_id.values()) - stored_keys)
    )


def test_bloom_filter_uses_few_bytes_per_key(spark, sample_dir):
    regulations_df = read_table(spark, sample_dir, "regulations")
    assert (
        16 * KeyBloomFilter.of(regulations_df).words.count()
        <= 6.1 * regulations_df.count()
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    dated_rows = [
        r
        for r in read_rows(data_dir, "regulations")
        if r["created_at"] and r["update_at"]
    ]
    by_entity = group_by(dated_rows, "entity")
    actual = estimates.approx_discovery_lag(spark, data_dir).collect()
    assert Counter(row.entity for row in actual) == Counter(list(by_entity))
    for entity, count, *percentiles in actual:
        deltas = (row["update_at"] - row["created_at"] for row in by_entity[entity])
        lags = sorted(int(delta.total_seconds()) for delta in deltas)
        tolerance = 0.01 * count + 1
        assert count == len(lags) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, [0.5, 0.9, 0.99], strict=True):
            min_rank = bisect_left(lags, estimate) + 1
            max_rank = bisect_right(lags, estimate)
            assert (
                estimate in lags
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_reports_all_frequent_dates_and_excludes_rare_dates(spark, data_dir):
    exact_counts = Counter(row["created_at"] for row in read_valid_records(data_dir))
    total = exact_counts.total()
    actual = estimates.approx_frequent_dates(spark, data_dir).collect()
    assert {date for date in exact_counts if exact_counts[date] >= 0.002 * total} <= {
        date for date, *_ in actual
    }
    for date, estimate, reported_total in actual:
        assert exact_counts[date] >= 0.001 * total >= abs(estimate - exact_counts[date])
        assert reported_total == total


def test_sampled_rates_are_deterministic_and_within_tolerance(spark, data_dir):
    metrics = run_sql(data_dir, validation_sql.VALIDATION_METRICS).to_pylist()
    invalid_counts = {row["field_name"]: row["invalid_count"] for row in metrics}
    actual = estimates.sampled_validation_rates(spark, data_dir).collect()
    assert actual == estimates.sampled_validation_rates(spark, data_dir).collect()
    assert sorted(row.field_name for row in actual) == sorted(FIELD_TYPES)
    for field, total, sample_size, estimate in actual:
        assert total == len(read_rows(data_dir, "scraped_records"))
        assert abs(sample_size - 0.1 * total) <= 1.5 * sqrt(total) + 1
        if sample_size == 0:
            assert estimate is None
        else:
            rate = invalid_counts[field] / total
            assert (
                abs(estimate - rate)
                <= 5 * sqrt(rate * (1 - rate) / sample_size) + 3 / sample_size
            )


def test_sample_is_independent_of_input_partitioning(spark, sample_dir, tmp_path):
    records = pq.read_table(f"{sample_dir}/scraped_records.parquet")
    pq.write_table(records, tmp_path / "scraped_records.parquet", row_group_size=100)
    expected = estimates.sampled_validation_rates(spark, str(tmp_path)).collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert (
            estimates.sampled_validation_rates(spark, str(tmp_path)).collect()
            == expected
        )
