"""Tests for loading rule files and validating tables with non-standard schemas."""

from __future__ import annotations

import logging
import re
from datetime import date, datetime

from lexharvest.operators.validation import coerce, validate, compute_validation_metrics
from lexharvest.plans.batches import (
    Batch,
    ValidationMetrics,
    quarantine_invalid,
    validate_batch,
)
from lexharvest.queries.validation import validate_by_rule_sets
from lexharvest.rules import Rule, load_rules
from tests.support.tables import make_df, record, collect_sorted_tuples, write_tables

MIXED_VALIDITY_RECORDS = [
    record(1),
    record(2, rtype_id="14.0"),
    record(3, title="", external_link="a b"),
    record(4, entity=None),
]


def test_rule_file_allows_unknown_keys_and_fields_without_options(tmp_path):
    path = tmp_path / "rules.yaml"
    path.write_text(
        "año: {type: integer, required: yes, regex: 20, coerce: no}\nnote:\n", "utf-8"
    )
    assert load_rules(path) == (Rule("año", "integer", True, "20"), Rule("note"))


def test_empty_rule_file_leaves_records_unchanged(spark, tmp_path):
    (tmp_path / "rules.yaml").touch()
    rules = load_rules(tmp_path / "rules.yaml")
    records_df = make_df(spark, "scraped_records", MIXED_VALIDITY_RECORDS)
    assert validate(records_df, rules).collect() == records_df.collect()
    assert compute_validation_metrics(records_df, rules).isEmpty()


def test_rule_field_missing_from_input_is_treated_as_null(spark):
    df = spark.range(2)
    assert collect_sorted_tuples(validate(df, (Rule("due", "date"),)), "id", "due") == [
        (0, None),
        (1, None),
    ]
    assert validate(df, (Rule("due", "date", required=True),)).isEmpty()


def test_typed_columns_are_coerced_via_string_representation(spark):
    cases = [
        (True, "string", "True"),
        (True, "integer", None),
        (14.0, "integer", None),
        (14, "integer", 14),
        (14, "string", "14"),
        (1, "boolean", True),
        (date(2022, 9, 11), "date", datetime(2022, 9, 11)),
        (float("nan"), "string", None),
        (2.5, "unknown", 2.5),
    ]
    column_names = [f"odd.`name` {number}" for number in range(len(cases))]
    inputs, types, expected = zip(*cases, strict=True)
    coerced_df = coerce(
        spark.createDataFrame([inputs], column_names),
        tuple(map(Rule, column_names, types)),
    )
    assert (coerced_df.columns, tuple(coerced_df.first())) == (column_names, expected)


def test_nan_is_missing_rather_than_invalid(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "code double")
    metrics_df = compute_validation_metrics(
        df, (Rule("code", "integer", required=True),)
    )
    assert tuple(metrics_df.first()) == ("code", 1, 2, 0, 2)


def test_validate_batch_computes_and_logs_metrics(spark, caplog):
    caplog.set_level(logging.INFO, "lexharvest")
    batch = validate_batch(
        make_df(spark, "scraped_records", MIXED_VALIDITY_RECORDS),
        load_rules(),
        ["record_id"],
    )
    invalid_counts = {
        name: count for name, count in batch.metrics.invalid_by_field.items() if count
    }
    assert invalid_counts == {"title": 1, "external_link": 1, "rtype_id": 1}
    assert collect_sorted_tuples(batch.records, "record_id", "rtype_id") == [
        (1, None),
        (2, None),
    ]
    assert "validated 4 records: 2 valid, 2 dropped" in caplog.text


def test_empty_batch_has_zero_totals(spark):
    rules = load_rules()
    batch = validate_batch(make_df(spark, "scraped_records", []), rules, ["record_id"])
    assert batch.metrics == ValidationMetrics(0, 0, {rule.field: 0 for rule in rules})


def test_batch_round_trips_through_save_and_open(spark, tmp_path):
    batch = validate_batch(
        make_df(spark, "scraped_records", MIXED_VALIDITY_RECORDS),
        load_rules(),
        ["record_id"],
    )
    batch.save(str(tmp_path))
    restored_batch = Batch.open(spark, str(tmp_path))
    assert (restored_batch.order, restored_batch.metrics) == (
        batch.order,
        batch.metrics,
    )
    assert sorted(restored_batch.records.collect()) == sorted(batch.records.collect())


def test_quarantine_reports_field_violations_and_flags_dropped_records(spark, tmp_path):
    records_df = make_df(
        spark, "scraped_records", MIXED_VALIDITY_RECORDS + MIXED_VALIDITY_RECORDS[2:]
    )
    valid_df, quarantine_df = quarantine_invalid(
        records_df, load_rules(), ["record_id"], str(tmp_path)
    )
    assert collect_sorted_tuples(valid_df, "record_id") == [(1,), (2,)]
    assert collect_sorted_tuples(
        quarantine_df, "record_id", "field_name", "problem", "raw_value", "row_dropped"
    ) == [
        (2, "rtype_id", "invalid", "14.0", False),
        (3, "external_link", "invalid", "a b", True),
        (3, "title", "invalid", "", True),
        (4, "entity", "missing", None, True),
    ]


def test_rule_set_patterns_match_python_regex_across_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lexharvest.rules.RULES_PER_PASS", 4)
    patterns = [
        r"^(.|\n)*$",
        r"[^\0]+$",
        r"[^\U0001F600-\U0001F64F]+$",
        r"(?a)\w+",
        r"(a)?(?(1)b|c)",
        r"\101",
        r"(?x)[a ]+$",
        "^.{1,100000}$",
        "^.{1,900}$",
        "[^b]*$",
    ]
    summaries = ["A", "a a", "ab", "c", "ñ", "\0", "a\n" * 50_000, "a😀" * 50_000]
    folder = write_tables(
        tmp_path,
        validation_rules=[
            {"rule_set": p, "field_name": "summary", "regex": p} for p in patterns
        ],
        scraped_records=[record(1, summary=summary) for summary in [None, *summaries]],
    )
    expected_invalid_counts = {
        p: sum(not re.match(p, summary) for summary in summaries) for p in patterns
    }
    metrics_df = validate_by_rule_sets(spark, folder)
    assert collect_sorted_tuples(metrics_df, "rule_set", "invalid_count") == sorted(
        expected_invalid_counts.items()
    )
