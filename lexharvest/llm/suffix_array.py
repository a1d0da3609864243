"""Find maximal repeats in a small set of segments using an enhanced suffix array.

Sorted suffixes with a common prefix form a longest common prefix (LCP) interval, and these
intervals nest like the nodes of a suffix tree. A single stack-based pass visits them bottom-up
(Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's prefix cannot be extended to the right. If
its suffixes are not all preceded by the same byte, it cannot be extended to the left either: it is
a maximal repeat, and those suffixes are all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel left context for a segment's start, and for suffixes preceded by different bytes.
LEFT_DIVERSE = -1

# This byte never occurs in UTF-8, so it terminates a suffix without matching any text.
_PADDING = b"\xff"

_COMPARE_BATCH_SIZE = 1024


class SuffixArray(NamedTuple):
    """Parallel arrays over suffixes in sorted order."""

    segment: np.ndarray
    offset: np.ndarray
    common: np.ndarray  # LCP length with the next suffix
    left: np.ndarray  # the byte before the suffix


class Repeat(NamedTuple):
    """A prefix of ``length`` bytes shared by the suffixes with ranks in ``[first, end)``."""

    length: int
    first: int
    end: int


def sort_suffixes(
    data: Sequence[bytes], segment: np.ndarray, offset: np.ndarray
) -> SuffixArray:
    """Build the enhanced suffix array of the suffixes ``data[segment][offset:]``."""
    sizes = np.array(list(map(len, data)))
    width = int(sizes.max()) + 1
    text = np.frombuffer(
        b"".join(segment_bytes.ljust(2 * width, _PADDING) for segment_bytes in data),
        np.uint8,
    )
    suffixes = sliding_window_view(text, width)
    starts = segment * 2 * width + offset
    order = np.argsort(suffixes[starts].view(f"S{width}").ravel(), kind="stable")
    segment = segment[order]
    offset = offset[order]
    starts = starts[order]

    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(0, len(order) - 1, _COMPARE_BATCH_SIZE):
        batch = suffixes[starts[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]]
        mismatches = batch[:-1] != batch[1:]
        mismatches[:, -1] = True
        lcp[batch_start : batch_start + len(mismatches)] = mismatches.argmax(axis=1)
    lengths = sizes[segment] - offset
    lcp = np.minimum(lcp, np.minimum(lengths, np.roll(lengths, -1)))
    left = np.where(offset > 0, text[starts - 1].astype(np.int64), LEFT_DIVERSE)
    return SuffixArray(segment, offset, lcp, left)


def sort_full_suffixes(data: Sequence[bytes], left: Sequence[int]) -> SuffixArray:
    """Build an enhanced suffix array from suffixes of any length and their left contexts."""
    order = sorted(range(len(data)), key=data.__getitem__)
    lcp = [
        _common_prefix_length(data[idx], data[next_idx])
        for idx, next_idx in pairwise(order)
    ]
    offsets = np.zeros(len(order), np.int64)
    return SuffixArray(
        np.array(order), offsets, np.array([*lcp, 0]), np.array(left)[order]
    )


def find_maximal_repeats(suffixes: SuffixArray, min_length: int) -> Iterator[Repeat]:
    """Yield every maximal repeat of at least ``min_length`` bytes, nested intervals first."""
    lcp = np.where(suffixes.common >= min_length, suffixes.common, 0)
    ranks = _find_candidate_ranks(lcp, suffixes.left)
    leaves = zip(ranks.tolist(), lcp[ranks].tolist(), suffixes.left[ranks].tolist())
    # Open intervals, outermost first, as [prefix length, first rank, left context so far].
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, lcp_length, left in leaves:
        first = rank
        while lcp_length < stack[-1][0]:
            length, first, context = stack.pop()
            if context != left:
                left = LEFT_DIVERSE
            if left == LEFT_DIVERSE:
                yield Repeat(length, first, rank + 1)
        if lcp_length > stack[-1][0]:
            stack.append([lcp_length, first, left])
        elif stack[-1][2] != left:
            stack[-1][2] = LEFT_DIVERSE


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    mismatches = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(np.append(mismatches, True).argmax())


def _find_candidate_ranks(lcp: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Return the suffix ranks in interval trees that can contain a maximal repeat.

    Trees whose suffixes are all preceded by the same byte are skipped, since none of their
    intervals is left-diverse.
    """
    matches_next = lcp > 0
    tree_ids = np.cumsum(~matches_next) - ~matches_next
    has_repeat = np.zeros(len(tree_ids), bool)
    has_repeat[
        tree_ids[matches_next & ((left != np.roll(left, -1)) | (left == LEFT_DIVERSE))]
    ] = True
    return np.flatnonzero(has_repeat[tree_ids])
