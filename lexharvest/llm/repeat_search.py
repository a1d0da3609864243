"""Distributed search for long repeats using a partial suffix array of the corpus.

The full array does not fit on one machine, but only intervals with a common prefix of at least
``min_length`` bytes matter. Suffixes are therefore bucketed by the anchor of their first
``min_length`` bytes (see ``minimizers``), which keeps each such interval in a single bucket:

1. Count the anchors. A suffix whose anchor occurs once is in no interval and is never shuffled.
2. Extract consecutive runs of the remaining suffixes as segments, and deduplicate the segments.
3. Recursively split oversized buckets by longer substrings that their suffixes share.
4. Sort each bucket's suffixes and scan their interval tree for maximal repeats.
5. Map every occurrence back to all source positions of its segment.

A suffix is compared only up to the end of its segment, so a long passage is found as a chain of
overlapping repeats that cover the same bytes. Use ``find_repeat_groups`` to get their full length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from lexharvest.llm.frames import (
    arrow_schema,
    to_record_batch,
    as_tuples,
    get_column_ddl,
    doc_key,
    save,
    split_batches,
    to_utf8_bytes,
)
from lexharvest.llm.minimizers import anchor_length, split_into_segments
from lexharvest.llm.suffix_array import SuffixArray, find_maximal_repeats, sort_suffixes
from lexharvest.primitives.relational import lookup

MIN_LENGTH = 200

# Maximum number of distinct segments in a bucket before it is split.
BUCKET_SIZE = 512

SPANS_TYPE = "array<struct<start int, end int>>"

# Longer texts are searched in overlapping chunks to bound memory use per row.
_STRETCH_BYTES = 1 << 19
_SPLIT_FACTOR = 12
_SUFFIXES_PER_SORT = 5000
_SEGMENT_SCHEMA = "starts array<int>, bucket bigint, anchor_offset int, data binary"


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeats of at least ``min_length`` bytes.

    Args:
        merged: whether tasks merge overlapping spans instead of keeping one per repeat start.
    """

    min_length: int
    bucket_size: int
    merged: bool = True

    def in_documents(self, docs: DataFrame) -> DataFrame:
        """Return a materialized DataFrame of each ``doc`` with repeats and their ``spans``."""
        max_suffixes = self.min_length - anchor_length(self.min_length) + 1
        chunk_spans = self._spans(
            self._shared_segments(_chunk_documents(docs, self.min_length)), max_suffixes
        )
        doc = col("owner").dropFields("base").alias("doc")
        spans = transform(
            "spans", lambda span: _shift_span(span, col("owner.base"))
        ).alias("spans")
        all_spans = flatten(collect_set("spans")).alias("spans")
        return save(chunk_spans.select(doc, spans).groupBy("doc").agg(all_spans))

    def _shared_segments(self, texts: DataFrame) -> DataFrame:
        """Return segments with a non-unique anchor, with their ``starts`` in their ``owner``."""
        schema = f"{get_column_ddl(texts, 'owner')}, {_SEGMENT_SCHEMA}"
        batch_schema = arrow_schema(schema)
        min_length = self.min_length
        merged = self.merged

        def extract_shared_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                owners, data, singleton_starts = (
                    column.to_pylist() for column in batch.columns
                )
                starts_by_segment = _group_segment_starts(
                    data, singleton_starts, min_length, merged
                )
                rows = [
                    (owners[idx], starts, *segment)
                    for (idx, *segment), starts in starts_by_segment.items()
                ]
                yield to_record_batch(rows, batch_schema)

        with_singletons = texts.join(
            save(_find_singleton_segments(texts, min_length)), "owner", "left"
        )
        return with_singletons.mapInArrow(extract_shared_segments, schema).withColumn(
            "copies", F.size("starts")
        )

    def _spans(self, segments: DataFrame, max_suffixes: int) -> DataFrame:
        """Find repeated spans per ``owner``, given segments of at most ``max_suffixes`` suffixes."""
        segments = save(
            segments.withColumn("digest", unhex(sha2("data", 256)).substr(1, 16))
        )
        sizes = segments.groupBy("bucket").agg(count_distinct("digest").alias("size"))
        oversized = save(sizes.filter(col("size") > self.bucket_size).select("bucket"))

        def get_distinct_segments(how: str) -> DataFrame:
            return (
                lookup(segments, oversized, ["bucket"], how, spread_by=["owner"])
                .groupBy("bucket", "digest", "anchor_offset", "data")
                .agg(F.sum("copies").alias("copies"))
            )

        segment_spans = self._scan(get_distinct_segments("left_anti"))
        if not oversized.isEmpty():
            suffixes_per_part = -(-max_suffixes // _SPLIT_FACTOR)
            part_spans = self._spans(
                self._split(get_distinct_segments("left_semi"), suffixes_per_part),
                suffixes_per_part,
            )
            segment_spans = segment_spans.union(
                part_spans.groupBy("owner").agg(flatten(collect_list("spans")))
            )
        sources = segments.select("owner", "starts", "digest")
        matched = lookup(
            sources, save(segment_spans), ["digest"], "inner", spread_by=["owner"]
        )
        shifted = transform(
            "starts",
            lambda offset: transform("spans", lambda span: _shift_span(span, offset)),
        )
        return matched.select("owner", flatten(shifted).alias("spans"))

    def _split(self, segments: DataFrame, max_suffixes: int) -> DataFrame:
        """Split segments into parts that represent at most ``max_suffixes`` suffixes each.

        A suffix is assigned to a part by its distance to the anchor, and to a new bucket by the
        bytes shared by all suffixes of that part. Both depend only on its first ``min_length``
        bytes. When ``max_suffixes`` is 1, each bucket holds a single string.
        """
        anchor = col("anchor_offset")
        last = F.length("data") - self.min_length
        min_part, max_part = (
            floor(distance / max_suffixes) for distance in (anchor - last, anchor)
        )
        max_offset = (anchor - col("part") * max_suffixes).cast("int")
        first = greatest(max_offset - max_suffixes + 1, lit(0))
        shared_bytes = substring(
            "data", max_offset + 1, self.min_length - max_suffixes + 1
        )
        size = least(max_offset, last) - first + self.min_length
        return segments.withColumn(
            "part", explode(sequence(min_part, max_part))
        ).select(
            col("digest").alias("owner"),
            array(first).alias("starts"),
            xxhash64("part", shared_bytes).alias("bucket"),
            (anchor - first).alias("anchor_offset"),
            substring("data", first + 1, size).alias("data"),
            "copies",
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        """Return the repeated ``spans`` in each distinct segment, keyed by ``digest``."""
        schema = f"digest binary, spans {SPANS_TYPE}"
        batch_schema = arrow_schema(schema)
        min_length = self.min_length
        merged = self.merged

        def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _iter_bucket_batches(batches, min_length):
                _, digests, data, copies, counts = zip(*rows)
                suffixes = sort_suffixes(
                    data, *_suffix_starts(np.array(counts), np.array(copies))
                )
                spans = _find_repeated_spans(suffixes, min_length, merged)
                by_segment = groupby(sorted(spans), itemgetter(0))
                output_rows = [
                    (digests[idx], [span for _, span in group])
                    for idx, group in by_segment
                ]
                yield to_record_batch(output_rows, batch_schema)

        partitioned = segments.select("bucket", "digest", "data", "copies").repartition(
            "bucket"
        )
        return partitioned.sortWithinPartitions("bucket").mapInArrow(
            scan_buckets, schema
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint ``(start, end)`` ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return list(
        zip(starts[is_run_start].tolist(), ends[np.roll(is_run_start, -1)].tolist())
    )


def _chunk_documents(docs: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks, each starting at byte offset ``owner.base``.

    Every window of ``min_length`` bytes lies in exactly one chunk.
    """
    texts = docs.select(doc_key(), to_utf8_bytes().alias("text")).filter(
        F.length("text") >= min_length
    )
    chunk_offsets = sequence(lit(0), F.length("text") - min_length, lit(_STRETCH_BYTES))
    return texts.withColumn("base", explode(chunk_offsets)).select(
        struct("doc.*", "base").alias("owner"),
        substring("text", col("base") + 1, _STRETCH_BYTES + min_length - 1).alias(
            "text"
        ),
    )


def _group_segment_starts(
    texts: list[bytes],
    singleton_starts: list[list[int] | None],
    min_length: int,
    merged: bool,
) -> dict[tuple, list[int]]:
    """Group the starts of non-singleton segments by text index, anchor, anchor offset and bytes."""
    skipped = [set(starts or ()) for starts in singleton_starts]
    starts_by_segment = defaultdict(list)
    for idx, start, end, anchor, offset in zip(
        *map(memoryview, split_into_segments(texts, min_length))
    ):
        if start not in skipped[idx]:
            starts = starts_by_segment[idx, anchor, offset, texts[idx][start:end]]
            # When three copies overlap, as in periodic text, the middle one is redundant.
            if merged and len(starts) > 1 and start - starts[-2] <= end - start:
                starts.pop()
            starts.append(start)
    return starts_by_segment


def _find_singleton_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return, per ``owner``, the starts of segments whose anchor occurs only once."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = split_into_segments(batch["text"].to_pylist(), min_length)
            anchors, first, counts = np.unique(
                segments.anchor, return_index=True, return_counts=True
            )
            columns = [
                anchors,
                counts,
                segments.start[first],
                batch["owner"].take(segments.text[first]),
            ]
            yield pa.record_batch(columns, ["anchor", "uses", "start", "owner"])

    schema = (
        f"anchor bigint, uses bigint, start bigint, {get_column_ddl(texts, 'owner')}"
    )
    # For an anchor that occurs once, the minimum of each field is that occurrence's value.
    fields = texts.schema["owner"].dataType.names
    only_owner = struct(*(F.min(f"owner.{name}").alias(name) for name in fields))
    return (
        texts.mapInArrow(count_anchors, schema)
        .groupBy("anchor")
        .agg(
            F.sum("uses").alias("uses"),
            only_owner.alias("owner"),
            F.min("start").alias("start"),
        )
        .filter(col("uses") == 1)
        .groupBy("owner")
        .agg(collect_list(col("start").cast("int")).alias("lone"))
    )


def _iter_bucket_batches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[list[tuple]]:
    """Yield sorted segments in batches of whole buckets, each with its number of suffixes to sort.

    No two suffixes of a segment share their first ``min_length`` bytes, so the only segment in a
    bucket needs just its first suffix, to match its own duplicates.
    """
    buffer, suffix_count = [], 0
    rows = chain.from_iterable(map(as_tuples, split_batches(batches)))
    for _, members in groupby(rows, itemgetter(0)):
        bucket = list(members)
        for row in bucket:
            count = len(row[2]) - min_length + 1 if len(bucket) > 1 else 1
            buffer.append((*row, count))
            suffix_count += count
        if suffix_count >= _SUFFIXES_PER_SORT:
            yield buffer
            buffer, suffix_count = [], 0
    if buffer:
        yield buffer


def _suffix_starts(
    counts: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's segment and offset. An extra entry at offset 0 represents duplicates."""
    segment = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(segment)) - (np.cumsum(counts) - counts)[segment]
    duplicated = np.flatnonzero(copies > 1)
    return np.concatenate([segment, duplicated]), np.concatenate(
        [offset, np.zeros_like(duplicated)]
    )


def _find_repeated_spans(
    suffixes: SuffixArray, min_length: int, merged: bool
) -> Iterator[tuple]:
    """Yield ``(segment, span)`` for occurrences of maximal repeats, excluding nested ones."""
    max_lengths = np.zeros(len(suffixes.segment), np.int64)
    for length, first, end in reversed(
        list(find_maximal_repeats(suffixes, min_length))
    ):
        max_lengths[first:end] = length
    # Map segments into one offset space, with gaps so spans from different segments never merge.
    stride = 2 * min_length
    starts = (suffixes.segment * stride + suffixes.offset)[max_lengths > 0]
    ends = starts + max_lengths[max_lengths > 0]
    for start, end in (
        merge_spans(starts, ends) if merged else zip(starts.tolist(), ends.tolist())
    ):
        yield start // stride, (start % stride, end % stride)


def _shift_span(span: Column, offset: Column) -> Column:
    return span.withField("start", span["start"] + offset).withField(
        "end", span["end"] + offset
    )
