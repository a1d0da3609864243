"""Rule-driven validation of any DataFrame, static or streaming.

For each ruled field the value is converted to the rule's type and matched against its pattern.
A value that fails becomes null and counts as invalid. A record is then dropped if a required
field is null, whether it was missing or invalid. Only an intricate pattern calls for Python.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from lexharvest.functions.dates import strict_timestamp
from lexharvest.functions.links import valid_url
from lexharvest.functions.patterns import matches_at_start
from lexharvest.functions.text import concat_matching_names
from lexharvest.functions.values import as_text, strict_boolean, strict_integer
from lexharvest.primitives.relational import filter_without_pushdown
from lexharvest.rules import Rule, RuleSet
from lexharvest.schemas import BOOLEAN, LONG, STRING, TIMESTAMP


class _TypedColumn(NamedTuple):
    column: Column
    type: DataType

    @property
    def text(self) -> Column:
        return as_text(self.column, self.type)


class FieldCheck(NamedTuple):
    """One field under one rule: its input, and its ``result``, which is null if it failed."""

    raw: _TypedColumn
    result: Column

    @property
    def is_missing(self) -> Column:
        return self.raw.column.isNull()

    @property
    def is_invalid(self) -> Column:
        return self.raw.column.isNotNull() & self.result.isNull()


def _get_input_column(field: str, types: Mapping[str, DataType]) -> _TypedColumn:
    if field not in types:
        return _TypedColumn(lit(None).cast(STRING), STRING)
    column = col("`" + field.replace("`", "``") + "`")
    if isinstance(types[field], FloatType | DoubleType):
        column = nanvl(column, lit(None))
    return _TypedColumn(column, types[field])


def _convert(raw: _TypedColumn, rule: Rule) -> _TypedColumn:
    match rule.type:
        case "string":
            return _TypedColumn(raw.text, STRING)
        case "integer":
            return _TypedColumn(strict_integer(raw.text), LONG)
        case "boolean":
            return _TypedColumn(strict_boolean(raw.text), BOOLEAN)
        case "date":
            return _TypedColumn(strict_timestamp(raw.text), TIMESTAMP)
        case "url":
            return _TypedColumn(valid_url(raw.text, rule.url_punctuation), STRING)
        case _:
            return raw


# Columns that are valid under a rule's type as they are, and the type they are widened to.
_ALREADY_TYPED = {
    "integer": (IntegralType, LONG),
    "boolean": (BooleanType, BOOLEAN),
    "date": (TimestampNTZType | TimestampType | DateType, TIMESTAMP),
}


def _ensure_type(raw: _TypedColumn, rule: Rule) -> _TypedColumn:
    accepted, target = _ALREADY_TYPED.get(rule.type, ((), None))
    if isinstance(raw.type, accepted):
        return _TypedColumn(raw.column.cast(target), target)
    return _convert(raw, rule)


class ValidationResult:
    """Records next to the result of each rule, from which all views of a validation derive.

    Args:
        fields: the columns that rules may refer to; by default all. A rule for any other field
            sees only nulls.

    Attributes:
        rows: the records, with working columns.
        checks: for each rule, expressions over ``rows``.
    """

    def __init__(
        self,
        records: DataFrame,
        rules: Iterable[Rule],
        fields: Collection[str] | None = None,
    ):
        self._columns = records.columns
        types = {
            f.name: f.dataType
            for f in records.schema
            if fields is None or f.name in fields
        }
        self.checks: dict[Rule, FieldCheck] = {}
        converted, matched = {}, {}
        for number, rule in enumerate(dict.fromkeys(rules)):
            name = f"_result_{number}"
            raw = _get_input_column(rule.field, types)
            converted[name], data_type = _ensure_type(raw, rule)
            result = _TypedColumn(col(name), data_type)
            if rule.regex:
                matched[name] = when(
                    matches_at_start(result.text, rule.regex), result.column
                )
            self.checks[rule] = FieldCheck(raw, result.column)
        self.rows = records.withColumns(converted).withColumns(matched)

    def null_required(self, rules: Iterable[Rule] | None = None) -> dict[str, Column]:
        """For each field that ``rules``, by default all, require: whether it ends up null."""
        rules = self.checks if rules is None else rules
        return {
            rule.field: self.checks[rule].result.isNull()
            for rule in rules
            if rule.required
        }

    def is_valid(self, rules: Iterable[Rule] | None = None) -> Column:
        """Whether the record is kept under ``rules``, by default all."""
        return reduce(
            and_, [~null for null in self.null_required(rules).values()], lit(True)
        )

    def typed(self, rows: DataFrame, *keep: str) -> DataFrame:
        """Put each result in its field's place in ``rows`` and drop the working columns."""
        results = {rule.field: check.result for rule, check in self.checks.items()}
        wanted = {*self._columns, *results, *keep}
        return rows.withColumns(results).drop(*(set(rows.columns) - wanted))

    def counters(self) -> list[Column]:
        """Aggregates over ``rows``: two totals, and ``invalid_counts`` in the order of rules."""
        invalid = [count_if(check.is_invalid) for check in self.checks.values()]
        return [
            count("*").alias("total_input_rows"),
            count_if(self.is_valid()).alias("total_valid_rows"),
            array(*invalid).cast("array<bigint>").alias("invalid_counts"),
        ]


def coerce(records: DataFrame, rules: RuleSet, flag: str | None = None) -> DataFrame:
    """Type every ruled field and null what is invalid, but drop nothing.

    If ``flag`` is given, a column of that name says whether ``validate`` keeps the record.
    """
    assessment = ValidationResult(records, rules)
    if flag is None:
        return assessment.typed(assessment.rows)
    return assessment.typed(
        assessment.rows.withColumn(flag, assessment.is_valid()), flag
    )


def validate(records: DataFrame, rules: RuleSet) -> DataFrame:
    """The valid records, typed. Columns without a rule pass through."""
    assessment = ValidationResult(records, rules)
    return assessment.typed(
        filter_without_pushdown(assessment.rows, assessment.is_valid())
    )


def count_validation_results(
    records: DataFrame, rules: RuleSet, by: Sequence[str] = ()
) -> DataFrame:
    """One row of ``Assessment.counters`` per group, in one pass."""
    assessment = ValidationResult(records, rules)
    return assessment.rows.groupBy(*by).agg(*assessment.counters())


def unpivot_field_metrics(
    counts: DataFrame, rules: RuleSet, by: Sequence[str] = ()
) -> DataFrame:
    """Unfold the rows of ``count_results`` into one per field. No input gives no rows."""
    names = lit([rule.field for rule in rules]).cast("array<string>")
    per_field = explode(map_from_arrays(names, "invalid_counts"))
    return counts.filter(col("total_input_rows") > 0).select(
        *by, per_field.alias("field_name", "invalid_count"), *_total_columns()
    )


def compute_validation_metrics(
    records: DataFrame, rules: RuleSet, by: Sequence[str] = ()
) -> DataFrame:
    """Per field the ``invalid_count``, before any drop, with input, valid and dropped totals."""
    return unpivot_field_metrics(
        count_validation_results(records, rules, by), rules, by
    )


def _total_columns() -> list[Column | str]:
    dropped = col("total_input_rows") - col("total_valid_rows")
    return ["total_input_rows", "total_valid_rows", dropped.alias("total_dropped_rows")]


def _to_struct_array(entries: Sequence[Column], schema: str) -> Column:
    """An array of the ``entries`` that are not null, as structs with the fields of ``schema``."""
    alike = [entry.cast(f"struct<{schema}>") for entry in entries or [lit(None)]]
    return array_compact(array(*alike))


def get_validation_errors(
    records: DataFrame, rules: RuleSet, keep: Sequence[str]
) -> DataFrame:
    """One row per ``invalid`` value and per ``missing`` required one, with the input text."""
    assessment = ValidationResult(records, rules)
    entries = []
    for rule, check in assessment.checks.items():
        has_problem = check.result.isNull() if rule.required else check.is_invalid
        problem = when(check.is_missing, "missing").otherwise("invalid")
        entries.append(
            when(has_problem, struct(lit(rule.field), problem, check.raw.text))
        )
    return assessment.rows.select(
        *keep,
        inline(
            _to_struct_array(
                entries, "field_name string, problem string, raw_value string"
            )
        ),
        (~assessment.is_valid()).alias("row_dropped"),
    )


def get_dropped_records(records: DataFrame, rules: RuleSet) -> DataFrame:
    """The records that validation drops, untouched, with their invalid and missing fields.

    Both lists name only required fields, since no other can drop a record.
    """
    assessment = ValidationResult(records, [rule for rule in rules if rule.required])
    checks = {rule.field: check for rule, check in assessment.checks.items()}
    return filter_without_pushdown(assessment.rows, ~assessment.is_valid()).select(
        *records.columns,
        concat_matching_names({name: c.is_invalid for name, c in checks.items()}).alias(
            "invalid_fields"
        ),
        concat_matching_names({name: c.is_missing for name, c in checks.items()}).alias(
            "missing_fields"
        ),
    )


def get_recovered_records(
    records: DataFrame, rules: RuleSet, looser: RuleSet
) -> DataFrame:
    """The records that ``rules`` drop but the ``looser`` rules keep, typed by the latter."""
    return validate(get_dropped_records(records, rules).select(records.columns), looser)


def compute_metrics_by_rule_set(
    records: DataFrame, rule_sets: Mapping[str, RuleSet]
) -> DataFrame:
    """``validation_metrics`` under each named rule set, all from one pass over the records."""
    assessment = ValidationResult(records, chain.from_iterable(rule_sets.values()))
    entries = []
    for name, rules in rule_sets.items():
        valid = count_if(assessment.is_valid(rules))
        for rule in rules:
            invalid = count_if(assessment.checks[rule].is_invalid)
            entries.append(struct(lit(name), lit(rule.field), invalid, valid))
    schema = "rule_set string, field_name string, invalid_count bigint, total_valid_rows bigint"
    counts = assessment.rows.agg(
        count("*").alias("total_input_rows"),
        _to_struct_array(entries, schema).alias("_rules"),
    )
    return counts.select("total_input_rows", inline("_rules")).select(
        "rule_set", "field_name", "invalid_count", *_total_columns()
    )


def compute_rule_change_impact(
    records: DataFrame,
    current: RuleSet,
    candidates: Mapping[str, RuleSet],
    keep: Sequence[str],
    fields: Collection[str] | None = None,
) -> DataFrame:
    """The records that a candidate ``rule_set`` would have ``newly_dropped`` or ``newly_kept``.

    ``deciding_fields`` names the required fields that are null under the rules that drop the
    record. The ``keep`` columns are shown as they came in.
    """
    required = [rule for rule in chain(current, *candidates.values()) if rule.required]
    assessment = ValidationResult(records, required, fields)
    kept_now = assessment.is_valid(current)
    reasons_now = concat_matching_names(assessment.null_required(current))
    entries = []
    for name, rules in candidates.items():
        effect = when(kept_now, "newly_dropped").otherwise("newly_kept")
        reasons = concat_matching_names(assessment.null_required(rules))
        change = struct(
            lit(name), effect, when(kept_now, reasons).otherwise(reasons_now)
        )
        entries.append(when(kept_now != assessment.is_valid(rules), change))
    changes = _to_struct_array(
        entries, "rule_set string, effect string, deciding_fields string"
    )
    return assessment.rows.select(*keep, inline(changes))
