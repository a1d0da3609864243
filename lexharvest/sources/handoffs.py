"""Parse the JSON handoff messages that carry records from extraction to validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType

from lexharvest.functions.text import strip
from lexharvest.primitives.relational import filter_without_pushdown
from lexharvest.schemas import BOOLEAN, RECORD_FIELDS, STRING, TEXT_RECORD, build_struct

HANDOFF_ORDER = ("payload_id", "record_num")

# Matches a JSON string, or an unquoted number or NaN that ends a value. Matching strings
# prevents their contents from being mistaken for numbers.
_STRING_OR_NUMBER = (
    r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
    r"|(?<![0-9])(NaN|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
_ENVELOPE_SCHEMA = build_struct(
    records=ArrayType(TEXT_RECORD), complete=BOOLEAN, damage=STRING
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_payloads(messages: DataFrame) -> DataFrame:
    """Wrap ``payload`` in a JSON envelope and parse it into a ``_message`` column.

    On its own, ``from_json`` accepts a single object as an array and ignores trailing text. The
    envelope's last key is only reached after a complete value. The payload must also parse as the
    sole element of an array, since no trailing text is valid in both an object and an array.

    Numbers are quoted first to preserve their formatting; otherwise ``1e1`` would become ``10.0``.
    """
    quoted = col("_quoted")
    is_single_value = json_array_length(concat(lit("["), quoted, lit("]"))) == 1
    envelope = concat(lit('{"records":'), quoted, lit(',"complete":true}'))
    return (
        messages.withColumn(
            "_quoted", regexp_replace("payload", _STRING_OR_NUMBER, '"$1$2"')
        )
        .withColumn(
            "_message",
            from_json(
                when(is_single_value, envelope), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
        .drop("_quoted")
    )


def _extract_records(parsed: Column) -> Column:
    """Return a parsed payload's records, or null if it is not a complete array of objects."""
    all_objects = forall(parsed.records, lambda record: record.isNotNull())
    return when(parsed.complete & parsed.damage.isNull() & all_objects, parsed.records)


def unpack_handoffs(messages: DataFrame) -> DataFrame:
    """Explode each ``payload`` into records with a 1-based ``record_num`` and ten string fields.

    Missing keys, nulls and NaN become null. A payload that is not a complete array of objects
    produces no rows. Other message columns are preserved.
    """
    passthrough_cols = [name for name in messages.columns if name != "payload"]
    nan_literal = lit("NaN")
    return (
        _parse_payloads(messages)
        .select(
            *passthrough_cols,
            posexplode(_extract_records(col("_message"))).alias("_index", "_record"),
        )
        .select(
            *passthrough_cols,
            (col("_index") + 1).alias("record_num"),
            *[
                nullif(f"_record.{name}", nan_literal).alias(name)
                for name in RECORD_FIELDS
            ],
        )
    )


def find_unreadable_messages(messages: DataFrame) -> DataFrame:
    """Return messages that ``unpack_handoffs`` cannot parse, replacing ``payload`` with ``reason``.

    The reason is ``blank``, ``not_an_array``, ``cut_off`` (truncated) or otherwise ``malformed``.
    """
    payload = strip("payload")
    reason = (
        when(coalesce(payload, lit("")) == "", "blank")
        .when(~payload.startswith("["), "not_an_array")
        .when(~payload.endswith("]"), "cut_off")
        .otherwise("malformed")
    )
    invalid_df = filter_without_pushdown(
        _parse_payloads(messages), _extract_records(col("_message")).isNull()
    )
    return invalid_df.withColumn("reason", reason).drop("payload", "_message")
