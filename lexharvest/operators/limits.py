"""Validate records against the store's column limits before writing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

from lexharvest.functions.text import concat_matching_names
from lexharvest.schemas import INT, REGULATIONS, TEXT_LIMITS

_INT_RANGE = (-(2**31), 2**31 - 1)


def _build_limit_checks() -> dict[str, tuple[Column, Column]]:
    """Map each bounded column to its length or value and an out-of-range predicate."""
    bounds = {name: (length(name), (0, limit)) for name, limit in TEXT_LIMITS.items()}
    bounds |= {
        f.name: (col(f.name), _INT_RANGE) for f in REGULATIONS if f.dataType == INT
    }
    return {
        name: (size, ~size.between(*valid_range))
        for name, (size, valid_range) in bounds.items()
    }


def is_oversize() -> Column:
    """Check whether any value of a typed record exceeds its column limit. Never null."""
    return coalesce(
        reduce(
            or_, [exceeds_limit for _, exceeds_limit in _build_limit_checks().values()]
        ),
        lit(False),
    )


def oversize_columns() -> Column:
    """Return the comma-separated names of the columns whose limits a typed record exceeds."""
    return concat_matching_names(
        {
            name: exceeds_limit
            for name, (_, exceeds_limit) in _build_limit_checks().items()
        }
    )


def find_limit_violations(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per limit violation, with its ``column_name`` and ``measured`` length or value."""
    entries = [
        when(exceeds_limit, struct(lit(name), size.cast("bigint")))
        for name, (size, exceeds_limit) in _build_limit_checks().items()
    ]
    violations = inline(array_compact(array(*entries))).alias("column_name", "measured")
    return records.select(*keep_columns, violations)
