"""Cheap estimates from mergeable sketches and samples, for sizing and pre-filtering a load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from lexharvest.operators.documents import NATURAL_KEY, key_hash, normalize_key
from lexharvest.operators.validation import count_validation_results
from lexharvest.primitives.relational import find_frequent_values, lookup
from lexharvest.rules import RuleSet
from lexharvest.workspace import checkpoint


def estimate_distinct_documents(
    valid_records: DataFrame, regulations: DataFrame, precision: int = 14
) -> DataFrame:
    """Count rows and estimate distinct keys per entity in the store, the batch and their union.

    Only HyperLogLog sketches of ``2 ** precision`` buckets are shuffled. The default has a
    standard error of 0.8%.
    """

    def hash_keys(df: DataFrame, output_column: str) -> DataFrame:
        rows_with_entity = df.filter(col("entity").isNotNull())
        return normalize_key(rows_with_entity).select(
            "entity", key_hash().alias(output_column)
        )

    sketches = (
        hash_keys(regulations, "stored")
        .unionByName(hash_keys(valid_records, "batch"), allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            count("stored").alias("stored_rows"),
            count("batch").alias("batch_rows"),
            hll_sketch_agg("stored", precision).alias("stored"),
            hll_sketch_agg("batch", precision).alias("batch"),
        )
    )
    return sketches.select(
        "entity",
        "stored_rows",
        "batch_rows",
        hll_sketch_estimate("stored").alias("stored_keys"),
        hll_sketch_estimate("batch").alias("batch_keys"),
        hll_sketch_estimate(hll_union("stored", "batch")).alias("combined_keys"),
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter of natural keys, backed by a DataFrame so it can scale to any size.

    Each key sets a few bits in one 64-bit word. The filter is built with an aggregation and
    probed with a join on the word index.

    Attributes:
        words: the index (``word``) and ``bits`` of each non-zero word.
        size: the number of words.
    """

    words: DataFrame
    size: int

    BITS_SET_PER_KEY = 6

    @classmethod
    def of(cls, regulations: DataFrame, bits_per_key: int = 24) -> KeyBloomFilter:
        """Build a filter from the stored keys. The default false positive rate is about 0.1%."""
        num_words = max(1, ceil(regulations.count() * bits_per_key / 64))
        probes = normalize_key(regulations.select(*NATURAL_KEY)).select(
            *cls._probe(num_words)
        )
        return cls(probes.groupBy("word").agg(bit_or("mask").alias("bits")), num_words)

    @classmethod
    def _probe(cls, num_words: int) -> list[Column]:
        one = lit(1).cast("bigint")
        bit_hash = key_hash(salt=1)
        offsets = [
            shiftright(bit_hash, 6 * n).bitwiseAND(63)
            for n in range(cls.BITS_SET_PER_KEY)
        ]
        bits = [
            call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        ]
        word_index = pmod(key_hash(), lit(num_words))
        return [
            word_index.alias("word"),
            reduce(lambda a, b: a.bitwiseOR(b), bits).alias("mask"),
        ]

    def screen(self, valid_records: DataFrame, *keep_columns: str) -> DataFrame:
        """Return each distinct record's ``keep_columns`` and ``maybe_stored`` (false means new)."""
        probes = checkpoint(
            normalize_key(valid_records)
            .select(*keep_columns, *self._probe(self.size))
            .distinct()
        )
        has_all_bits = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        joined = lookup(probes, self.words, ["word"], spread_by=keep_columns)
        return joined.select(*keep_columns, has_all_bits.alias("maybe_stored"))


def estimate_discovery_lag(
    regulations: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate per-entity percentiles of the lag from publication to scraping, in seconds.

    Each result is an observed lag with a rank error of at most ``1 / accuracy`` of the entity's rows.
    """
    lag = (col("update_at") - col("created_at")).cast("bigint")
    fractions = [percentile / 100 for percentile in percentiles]
    lag_stats = (
        regulations.dropna(subset=["created_at", "update_at"])
        .groupBy("entity")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(lag, fractions, accuracy).alias("lags"),
        )
    )
    percentile_columns = [
        col("lags")[n].alias(f"p{p}_seconds") for n, p in enumerate(percentiles)
    ]
    return lag_stats.select("entity", "row_count", *percentile_columns)


def find_frequent_dates(
    valid_records: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return each ``created_at`` found in at least ``min_share`` of rows, with ``estimated_rows``."""
    frequent_dates = find_frequent_values(valid_records, col("created_at"), min_share)
    return frequent_dates.withColumnRenamed("value", "created_at")


def estimate_invalid_rates(
    records: DataFrame,
    rules: RuleSet,
    id_columns: Sequence[str],
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Estimate each field's ``invalid_rate`` from a random sample; null if the sample is empty.

    Rows are sampled by a hash of ``seed`` and ``id_columns``, so the sample does not depend on
    partitioning. ``id_columns`` must uniquely identify every row, including duplicates.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *id_columns), 11) / 2**53
    field_names = lit([rule.field for rule in rules]).cast("array<string>")
    field_counts = explode(map_from_arrays(field_names, "invalid_counts"))
    return (
        count_validation_results(records.filter(uniform_hash < fraction), rules)
        .select(field_counts.alias("field_name", "invalid"), "total_input_rows")
        .select(
            "field_name",
            records.agg(count("*")).scalar().alias("total_rows"),
            col("total_input_rows").alias("sample_rows"),
            try_divide("invalid", "total_input_rows").alias("invalid_rate"),
        )
    )
