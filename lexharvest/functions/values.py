"""Strict conversions between strings and typed values. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lexharvest.functions.dates import format_timestamp
from lexharvest.functions.text import WHITESPACE_PATTERN

# Accepted boolean literals, matched case-insensitively.
TRUE_STRINGS = ("true", "1", "yes", "y")
FALSE_STRINGS = ("false", "0", "no", "n")

_INTEGER_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+([+-]?[0-9]++(?:_[0-9]++)*+){WHITESPACE_PATTERN}*+\z"
)


def strict_integer(text: Column) -> Column:
    """Parse a signed 64-bit decimal integer. Accepts ``1_000`` but not ``14.0`` or ``1e3``."""
    return replace(regexp_extract(text, _INTEGER_PATTERN, 1), lit("_")).try_cast(
        "bigint"
    )


def strict_boolean(text: Column) -> Column:
    """Parse an accepted boolean literal; a plain cast would also accept ``t`` and ``f``."""

    def matches_any(literals: tuple[str, ...]) -> Column:
        return text.rlike(
            rf"\A{WHITESPACE_PATTERN}*+(?i:{'|'.join(literals)}){WHITESPACE_PATTERN}*+\z"
        )

    return when(matches_any(TRUE_STRINGS), True).when(matches_any(FALSE_STRINGS), False)


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value for rules and reports: ``True``, ``14``, timestamps in whole seconds."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, TimestampNTZType | TimestampType):
        return format_timestamp(value)
    return value.cast("string")
