"""Date parsing and formatting. All timestamps are timezone-naive to avoid time zone shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    rlike,
    size,
    split,
    substring_index,
    trim,
    when,
)

from lexharvest.functions.text import WHITESPACE_PATTERN
from lexharvest.schemas import TIMESTAMP

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"
_NORMALIZED_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"
_STRICT_TIMESTAMP_PATTERN = rf"\A{WHITESPACE_PATTERN}*+({_DATE_PATTERN}(?:{WHITESPACE_PATTERN}++{_TIME_PATTERN})?){WHITESPACE_PATTERN}*+\z"
_LEADING_DATE_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+({_DATE_PATTERN})(?:{WHITESPACE_PATTERN}|\z)"
)
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+"
    r"((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:Z|[+-]\d\d:\d\d)?"
    rf"{WHITESPACE_PATTERN}*+\z"
)


def strict_timestamp(text: Column | str) -> Column:
    """Parse ``year-month-day`` with an optional ``hour:minute:second``; return null otherwise.

    The regex validates the format, since a cast alone is too permissive, and the cast rejects
    invalid calendar dates. Only the rare values with irregular whitespace are normalized first.
    """
    is_normalized = rlike(text, lit(_NORMALIZED_TIMESTAMP_PATTERN))
    normalized = regexp_replace(
        regexp_extract(text, _STRICT_TIMESTAMP_PATTERN, 1),
        f"{WHITESPACE_PATTERN}+",
        " ",
    )
    return when(is_normalized, trim(text)).otherwise(normalized).try_cast(TIMESTAMP)


def lenient_timestamp(text: Column | str) -> Column:
    """Parse like ``strict_timestamp``, falling back to midnight on the text's leading date."""
    leading_date = regexp_extract(text, _LEADING_DATE_PATTERN, 1)
    return coalesce(strict_timestamp(text), leading_date.try_cast(TIMESTAMP))


def wall_clock(text: Column | str) -> Column:
    """Parse the local date and time of an ISO 8601 string, ignoring its UTC offset."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(TIMESTAMP)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds.

    ``date_format`` would convert through the session time zone and shift times that fall in
    a daylight saving gap.
    """
    return substring_index(timestamp.cast("string"), ".", 1)


def year_first(text: Column) -> Column:
    """Reformat an ISO timestamp or a ``day/month/year`` string as ``year-month-day``.

    Other values pass through unchanged. Validation is a separate step and is not done here.
    """
    parts = split(text, "/")
    day, month, year = (get(parts, index) for index in range(3))

    def zero_pad(part: Column) -> Column:
        return concat(repeat(lit("0"), 2 - length(part)), part)

    return (
        when(text.contains("T"), substring_index(text, "T", 1))
        .when(size(parts) == 3, concat_ws("-", year, zero_pad(month), zero_pad(day)))
        .otherwise(text)
    )


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)
