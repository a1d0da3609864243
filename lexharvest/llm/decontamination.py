"""Detect benchmark contamination in documents using approximate word-level matching.

An item may differ from a passage by k word edits. If it is split into k + 1 segments, at least one
must match exactly (the pigeonhole principle). An Aho-Corasick automaton finds all exact segment
matches, and edit distance is computed only around them, with the bit-parallel algorithm of Myers
(1999). No match within the edit limit is missed, and the documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, size

from lexharvest.llm.folding import NormalizedText, LazyTranslationTable, plain
from lexharvest.llm.frames import get_column_ddl, map_text_bytes, save, to_utf8_bytes


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Args:
        error_percent: maximum word edits as a percentage of the item's word count, rounded down.
        min_words: items with fewer words are skipped; the default skips only items with no words.
        block_bytes: maximum size of a broadcast block of items. Each block requires one pass
            over the documents.
    """

    error_percent: int = 20
    min_words: int = 1
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError("a match must keep at least one word of its item")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and matching benchmark item ``(item_id, text)``.

    The output has ``doc_id``, ``item_id``, the word-level edit ``distance``, the item's edit limit
    ``budget``, and the passage's ``start`` and ``end`` offsets in code points. If several passages
    match, the closest is returned, with ties going to the earliest. Matching ignores case, accents
    and punctuation. Full texts are searched, and null or empty texts never match. Ids may be null,
    duplicate rows in either input produce duplicate matches, and other columns are ignored. Empty
    input produces no rows.
    """
    match_dfs = [
        docs.select("doc_id", inline(matches))
        for matches in _iter_match_columns(benchmark, settings)
    ]
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_contamination`` match, unchanged."""
    for block_index, matches in enumerate(_iter_match_columns(benchmark, settings)):
        # Materialize between passes so that no task loads more than one broadcast block.
        docs = (save(docs) if block_index else docs).filter(size(matches) == 0)
    return docs


def find_best_match_end(
    pattern: Sequence[str], words: Iterable[str]
) -> tuple[int, int]:
    """Return the edit distance and end index of the first best match of ``pattern`` in ``words``.

    One column of the distance matrix is stored as two bit vectors: its positive and negative
    vertical deltas.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_or_neg = word_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _BenchmarkMatcher:
    """Matches texts against one broadcast block of ``(item_id, text)`` rows."""

    def __init__(self, block: Broadcast, settings: MatchSettings):
        self.block = block
        self.settings = settings
        self.folding = LazyTranslationTable(plain)

    @cached_property
    def items(self) -> list[tuple[object, list[str], int]]:
        """The id, normalized words and maximum edit distance of each item."""
        normalized_items = (
            (item_id, text.decode("utf-8", "replace").translate(self.folding).split())
            for item_id, text in self.block.value
        )
        return [
            (item_id, words, len(words) * self.settings.error_percent // 100)
            for item_id, words in normalized_items
            if len(words) >= self.settings.min_words
        ]

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Automaton mapping each segment to its ``(item index, end word offset)`` pairs."""
        postings_by_segment = defaultdict(list)
        for item_index, (_, words, max_edits) in enumerate(self.items):
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                postings_by_segment[f" {' '.join(words[start:end])} "].append(
                    (item_index, end)
                )
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton

    def search(self, text_bytes: bytes) -> list[tuple]:
        if not self.items:
            return []
        text = NormalizedText(text_bytes.decode("utf-8", "replace"), self.folding)
        matches = []
        for item_index, regions in self._candidates(text.line).items():
            item_id, pattern, max_edits = self.items[item_index]
            region_matches = (
                (find_best_match_end(pattern, text.words(low, high)), low)
                for low, high in regions
            )
            distance, end = min(
                (distance, low + end) for (distance, end), low in region_matches
            )
            if distance <= max_edits:
                window_words = list(
                    text.words(max(0, end - len(pattern) - max_edits), end)
                )
                start = end - find_best_match_end(pattern[::-1], window_words[::-1])[1]
                matches.append((item_id, distance, max_edits, *text.span(start, end)))
        return matches

    def _candidates(self, line: str) -> dict[int, list[list[int]]]:
        """Return each item's word ranges around its exact segment matches, merging overlaps."""
        alignments = defaultdict(set)
        prev_end_char = word_offset = 0
        for end_char, postings in self.pieces.iter(line):
            word_offset += line.count(" ", prev_end_char, end_char)
            prev_end_char = end_char
            for item_index, end in postings:
                alignments[item_index].add(word_offset - end)
        regions = defaultdict(list)
        for item_index, starts in alignments.items():
            _, pattern, max_edits = self.items[item_index]
            for start in sorted(starts):
                low = max(0, start - max_edits)
                high = start + len(pattern) + max_edits
                if regions[item_index] and low <= regions[item_index][-1][1]:
                    regions[item_index][-1][1] = high
                else:
                    regions[item_index].append([low, high])
        return regions


def _iter_match_columns(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Column]:
    """Yield one column per benchmark block, holding that block's matches in the ``text`` column."""
    fields_ddl = f"{get_column_ddl(benchmark, 'item_id')}, distance int, budget int, start bigint, end bigint"
    sc = benchmark.sparkSession.sparkContext
    for block in _iter_benchmark_blocks(benchmark, settings.block_bytes):
        matcher = _BenchmarkMatcher(sc.broadcast(block), settings)
        yield map_text_bytes(matcher.search, f"array<struct<{fields_ddl}>>")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple]]:
    """Stream items to the driver in blocks. Only a single-item block can exceed ``block_bytes``."""
    items_df = benchmark.select("item_id", to_utf8_bytes().alias("text")).filter(
        length("text") > 0
    )
    total_bytes = items_df.agg(F.sum(length("text"))).first()[0] or 0
    block, buffered_bytes = [], 0
    for item_id, text in items_df.repartition(
        total_bytes // block_bytes + 1
    ).toLocalIterator():
        if block and buffered_bytes + len(text) > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append((item_id, bytes(text)))
        buffered_bytes += len(text)
    yield block
