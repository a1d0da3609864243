"""List a corpus's maximal repeats at full length, with all their occurrences.

``repeat_search`` compares suffixes only up to the end of their segment, which determines the
repeated bytes and the candidate start positions of maximal repeats. This module extends the
suffixes at those few positions to the end of their repeated run and reruns the interval scan.

The output can be far larger than the corpus: n near-duplicates, or a word repeated n times, produce
about n^2 occurrences. It is not needed for removing repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from lexharvest.llm.frames import get_column_ddl, doc_key, flat_map, save, to_utf8_bytes
from lexharvest.llm.repeat_search import (
    BUCKET_SIZE,
    MIN_LENGTH,
    RepeatSearch,
    merge_spans,
)
from lexharvest.llm.suffix_array import (
    LEFT_DIVERSE,
    find_maximal_repeats,
    sort_full_suffixes,
)
from lexharvest.primitives.relational import lookup

_UNBOUNDED = 2**31 - 1


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    A repeat is maximal if extending it by one byte on either side would lose an occurrence. Each
    row has the repeat's ``group_id`` and ``length``, and the occurrence's ``doc_id`` and ``start``
    byte offset. Null and short texts produce no rows. Ids may be null or duplicated, and rows with
    the same id and text count as one document. Other columns are ignored. Empty input produces
    empty output.

    Suffixes are bucketed by their first ``low`` bytes and scanned for repeats with a length in
    ``[low, high)``. An oversized bucket splits that range in two: the lower range truncates its
    suffixes, so more of them deduplicate, and the upper range buckets them by a longer prefix.
    """
    low, high = col("low"), col("high")
    split_length = least(2 * low, low + ((high - low) / 2).cast("int"))
    suffixes = _find_repeat_start_suffixes(docs, min_length, bucket_size).withColumns(
        {"low": lit(min_length), "high": lit(_UNBOUNDED)}
    )
    occurrences = []
    while True:
        suffixes = save(
            suffixes.filter(F.length("data") >= low)
            .withColumn("data", substring("data", 1, high))
            .withColumn("bucket", struct(low, xxhash64(substring("data", 1, low))))
            .withColumn("key", concat_ws(" ", low, "left", sha2("data", 256)))
        )
        sizes = (
            suffixes.filter(high - low > 1).groupBy("bucket").agg(count_distinct("key"))
        )
        oversized = save(sizes.toDF("bucket", "size").filter(col("size") > bucket_size))
        join_oversized = partial(
            lookup, suffixes, oversized, ["bucket"], spread_by=["doc", "start"]
        )
        occurrences.append(_find_occurrences(join_oversized("left_anti")))
        if oversized.isEmpty():
            return reduce(DataFrame.union, occurrences)
        is_lower = col("is_lower")
        suffixes = (
            join_oversized("left_semi")
            .withColumn("is_lower", explode(lit([True, False])))
            .withColumns(
                {
                    "low": when(is_lower, low).otherwise(split_length),
                    "high": when(is_lower, split_length).otherwise(high),
                }
            )
        )


def _find_repeat_start_suffixes(
    docs: DataFrame, min_length: int, bucket_size: int
) -> DataFrame:
    """Return the suffix ``data`` and ``left`` byte at each maximal repeat ``start`` in a ``doc``."""

    def iter_repeat_starts(
        doc: dict, text: bytes, spans: list[dict]
    ) -> Iterator[tuple]:
        starts, ends = (
            np.array([span[name] for span in spans]) for name in ("start", "end")
        )
        run_ends = np.array([end for _, end in merge_spans(starts, ends)])
        for start in set(starts.tolist()):
            size = run_ends[np.searchsorted(run_ends, start)] - start
            prefix_hash = xxhash.xxh3_64_digest(text[start : start + min_length])
            yield doc, prefix_hash, (
                start,
                size,
                text[start - 1] if start else LEFT_DIVERSE,
            )

    repeat_spans = RepeatSearch(min_length, bucket_size, merged=False).in_documents(
        docs
    )
    texts = save(
        docs.select(doc_key(), to_utf8_bytes().alias("text"))
        .join(repeat_spans, "doc")
        .distinct()
    )
    schema = f"{get_column_ddl(texts, 'doc')}, opening binary, place struct<start int, size int, left int>"
    starts = save(flat_map(texts, iter_repeat_starts, schema))
    # The search treats every segment start as left-diverse, but most are not, so filter them here.
    min_left = F.min("place.left")
    max_left = F.max("place.left")
    contexts = starts.groupBy("opening").agg(
        ((min_left != max_left) | (min_left == LEFT_DIVERSE)).alias("differ")
    )
    positions = (
        lookup(
            starts,
            contexts.filter("differ"),
            ["opening"],
            "left_semi",
            spread_by=["doc"],
        )
        .groupBy("doc")
        .agg(collect_list("place").alias("places"))
    )
    data = substring("text", col("start") + 1, col("size")).alias("data")
    exploded = texts.join(positions, "doc").select("doc", "text", inline("places"))
    return exploded.select("doc", "start", "left", data)


def _find_occurrences(suffixes: DataFrame) -> DataFrame:
    """Scan each bucket's distinct suffixes and join the repeats back to all matching suffixes."""
    buckets = (
        suffixes.groupBy("bucket", "low", "high", "key", "left", "data")
        .count()
        .groupBy("bucket", "low", "high")
        .agg(collect_list(struct("key", "left", "data", "count")).alias("members"))
    )
    schema = "key string, groups array<struct<group_id string, length int>>"
    groups_by_key = save(flat_map(buckets.drop("bucket"), _scan_bucket, schema))
    matched = lookup(
        suffixes, groups_by_key, ["key"], "inner", spread_by=["doc", "start"]
    )
    return matched.select(inline("groups"), "doc.doc_id", "start")


def _scan_bucket(low: int, high: int, members: list[dict]) -> Iterator[tuple]:
    entries = [member for member in members for _ in range(min(member["count"], 2))]
    suffixes = sort_full_suffixes(
        *([entry[name] for entry in entries] for name in ("data", "left"))
    )
    sorted_entries = [entries[idx] for idx in suffixes.segment]
    groups = defaultdict(list)
    for length, first, end in find_maximal_repeats(suffixes, low):
        if length < high:
            group = (
                xxhash.xxh3_128_hexdigest(sorted_entries[first]["data"][:length]),
                length,
            )
            for key in {entry["key"] for entry in sorted_entries[first:end]}:
                groups[key].append(group)
    yield from groups.items()
