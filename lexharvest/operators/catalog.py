"""Merge multiple record feeds into a single document catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, lit

from lexharvest.operators.documents import (
    NATURAL_KEY,
    aggregate_by_document,
    get_stored_keys,
)
from lexharvest.operators.validation import validate
from lexharvest.rules import RuleSet


class Feed(NamedTuple):
    """Unvalidated records and the integer columns that define their sort order."""

    name: str
    records: DataFrame
    order: Sequence[str]


def merge_feeds(
    feeds: Sequence[Feed], regulations: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return one row per valid document, with the first feed containing it and that feed's summary.

    Also adds the number of ``copies``, the ``source_count`` and an ``already_stored`` flag.
    """
    ranked_feeds = [
        validate(feed.records, rules).select(
            *NATURAL_KEY,
            lit(rank).alias("rank"),
            array(*feed.order).cast("array<bigint>").alias("position"),
            lit(feed.name).alias("first_source"),
            "summary",
        )
        for rank, feed in enumerate(feeds)
    ]
    in_feed_flags = [
        bool_or(col("rank") == rank).cast("int") for rank in range(len(feeds))
    ]
    documents = aggregate_by_document(
        reduce(DataFrame.unionByName, ranked_feeds),
        ["rank", "position"],
        get_stored_keys(regulations),
        source_count=sum(in_feed_flags),
    )
    return documents.select(
        *NATURAL_KEY,
        "first_source",
        "summary",
        "copies",
        "source_count",
        col("stored_id").isNotNull().alias("already_stored"),
    )
