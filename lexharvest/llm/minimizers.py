"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's anchor, or minimizer, is its fixed-length substring with the smallest hash, so it depends
only on the window's bytes. Consecutive windows usually share an anchor and form a single segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Windows per chunk, small enough for the arrays to fit in the CPU cache.
_CHUNK = 15_000
_POSITION_BITS = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Segments stored as parallel arrays. Every window belongs to exactly one segment."""

    text: np.ndarray  # index of the source text
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray  # anchor hash
    anchor_offset: np.ndarray  # relative to the segment start


def anchor_length(window: int) -> int:
    """Return the largest power of two up to a third of the window size (at least 1).

    This makes anchors long enough to be rare, but short enough to be shared by many windows.
    """
    return 1 << max(0, (window // 3).bit_length() - 1)


def split_into_segments(texts: Sequence[bytes], window: int) -> Segments:
    """Split one or more texts into segments. Each text must have at least ``window`` bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    chunks = [
        _find_anchor_runs(data, low, window)
        for low in range(0, len(data) - window + 1, _CHUNK)
    ]
    run_starts, positions, hashes = map(np.concatenate, zip(*chunks))
    is_new_anchor = np.diff(positions, prepend=-1) != 0
    run_starts = run_starts[is_new_anchor]
    positions = positions[is_new_anchor]
    hashes = hashes[is_new_anchor]

    # Runs can cross text boundaries, so split them there and drop windows that span two texts.
    start_limits = text_offsets[1:] - window + 1
    splits = np.unique(np.concatenate([run_starts, text_offsets[:-1], start_limits]))
    text_idx = np.searchsorted(text_offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < start_limits[text_idx]
    text_idx = text_idx[in_bounds]
    start = splits[:-1][in_bounds]
    stop = splits[1:][in_bounds]
    run_idx = np.searchsorted(run_starts, start, "right") - 1
    base = text_offsets[text_idx]
    return Segments(
        text_idx,
        start - base,
        stop + window - 1 - base,
        hashes[run_idx],
        positions[run_idx] - start,
    )


def _find_anchor_runs(
    data: np.ndarray, low: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor position and anchor hash of each same-anchor run in a chunk."""
    length = anchor_length(window)
    hashes = _hash_substrings(data[low : low + _CHUNK + window - 1], length)
    # Store the position in the low bits so that hash ties resolve to the leftmost substring.
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width, n_candidates = 1, window - length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    run_starts = np.concatenate([[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1])
    positions = (minima[run_starts] & position_mask).astype(np.int64)
    return low + run_starts, low + positions, hashes[positions].view(np.int64)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte substring by repeated doubling."""
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    width = 1
    while width < length:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
    return hashes
