"""Test repeated passage detection against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexharvest.llm import minimizers, queries
from lexharvest.llm.repeat_groups import find_repeat_groups
from lexharvest.llm.repeats import annotate_repeats, strip_repeats
from lexharvest.llm.suffix_array import find_maximal_repeats, sort_suffixes
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    read_rows,
    settings,
    collect_sorted_tuples,
)

small_texts = st.lists(
    st.text("ab\0", min_size=6, max_size=25).map(str.encode), min_size=1
)


def reference_removals(rows: list[tuple], size: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes, computed by brute force."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[pos : pos + size]) for t in texts for pos in range(len(t) - size + 1)
    )
    removals = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - size + 1):
            if window_counts[hash(text[pos : pos + size])] > 1:
                removal_mask[pos : pos + size] = b"x" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        removals.append(
            (
                doc_id,
                tuple(run.span() for run in re.finditer(b"x+", removal_mask)),
                kept_bytes,
            )
        )
    return removals


def assert_removals_match(result_df, rows: list[tuple], size: int) -> None:
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(reference_removals(rows, size))


def reference_maximal_repeats(texts: list[bytes], size: int) -> set[tuple]:
    """Return the length and positions of each repeat that is both left- and right-maximal."""
    groups = defaultdict(list)
    for text_idx, text in enumerate(texts):
        for pos in range(len(text) - size + 1):
            groups[text[pos : pos + size]].append((text_idx, pos))
    repeats = set()
    queue = [(size, positions) for positions in groups.values() if len(positions) > 1]
    for length, positions in queue:
        if len({texts[n][pos - 1] if pos else (n,) for n, pos in positions}) == 1:
            continue
        by_next_byte = defaultdict(list)
        for text_idx, pos in positions:
            by_next_byte[
                texts[text_idx][pos + length : pos + length + 1] or text_idx
            ].append((text_idx, pos))
        if len(by_next_byte) > 1:
            repeats.add((length, frozenset(positions)))
        queue += [
            (length + 1, subgroup)
            for subgroup in by_next_byte.values()
            if len(subgroup) > 1
        ]
    return repeats


@given(small_texts, st.integers(1, 6))
def test_finds_all_maximal_repeats_and_occurrences(texts, size):
    starts = [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - size + 1)
    ]
    suffixes = sort_suffixes(texts, *np.array(starts).T)
    positions = list(zip(suffixes.segment.tolist(), suffixes.offset.tolist()))
    actual = [
        (n, frozenset(positions[start:end]))
        for n, start, end in find_maximal_repeats(suffixes, size)
    ]
    assert len(actual) == len(set(actual)) and set(actual) == reference_maximal_repeats(
        texts, size
    )


@given(small_texts, st.integers(1, 6), st.integers(1, 40))
def test_identical_windows_share_anchors_for_any_chunk_size(texts, size, chunk_size):
    segments = minimizers.split_into_segments(texts, size)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimizers, "_CHUNK", chunk_size)
        assert np.array_equal(minimizers.split_into_segments(texts, size), segments)
    anchors, windows = defaultdict(set), []
    for text_idx, start, end, anchor, offset in zip(*segments):
        for pos in range(start, end - size + 1):
            anchors[texts[text_idx][pos : pos + size]].add(
                (anchor, start + offset - pos)
            )
            windows.append((text_idx, pos))
    assert windows == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - size + 1)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


def make_corpus_with_repeats(size: int) -> list[tuple]:
    """Build a corpus with exact duplicates, near duplicates, periodic texts and shared passages.

    Includes shared passages just below, at and just above ``size`` bytes.
    """
    rng = Random(size)
    base = random_text(rng, size)
    passage = rng.randbytes(size).hex()
    texts = [
        base,
        base,
        "a" * size,
        "b" * (size + 1),
        "ab " * size,
        passage[: size // 2] * 5,
    ]
    for _ in range(40):
        pos = rng.randrange(len(base))
        texts.append(base[:pos] + random_text(rng, 1) + base[pos + 2 :])
        texts.append(
            random_text(rng, size // 4)
            + passage
            + random_text(rng, rng.randrange(size))
        )
    for length in (size - 1, size, size + 1):
        shared = rng.randbytes(size).hex()[:length]
        texts += [
            f"<{shared}>",
            f"({shared})",
            shared[: size // 2],
            shared[size // 2 :],
        ]
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "bucket_size"), [(200, 512), (200, 3), (9, 2)])
def test_removals_match_reference_for_any_bucket_size(spark, size, bucket_size):
    rows = make_corpus_with_repeats(size)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_removals_match(
            annotate_repeats(documents(spark, rows), size, bucket_size), rows, size
        )


def test_chunked_search_finds_all_repeats_in_long_texts(spark, monkeypatch):
    monkeypatch.setattr("lexharvest.llm.repeat_search._STRETCH_BYTES", 70)
    rows = make_corpus_with_repeats(50)
    assert_removals_match(annotate_repeats(documents(spark, rows), 50), rows, 50)


def test_removes_long_single_character_run(spark):
    annotated_df = annotate_repeats(documents(spark, [(1, f"<{'a' * 10**6}>")]))
    assert collect_sorted_tuples(annotated_df, "removed", "kept") == [
        ([(1, 10**6 + 1)], b"<>")
    ]


def test_annotate_repeats_handles_edge_cases(spark):
    annotated_df = annotate_repeats(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    assert_removals_match(annotated_df, edge_case_rows(), 200)
    assert_preserves_clashing_columns(annotated_df, "removed", "kept")
    assert annotate_repeats(documents(spark, [])).isEmpty()


def test_repeat_removals_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        {
            "doc_id": doc_id,
            "n_removed": (num_removed := sum(end - start for start, end in spans)),
            "n_bytes": num_removed + len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, spans, kept_bytes in reference_removals(rows, 200)
    ]
    assert_same_rows(queries.repeat_removals(spark, sample_dir), expected)


def test_strip_repeats_respects_character_boundaries_and_drops_emptied_texts(spark):
    # The characters adjacent to the passage differ, but share the UTF-8 byte closest to it.
    rows = [
        (1, "aé0123456789éb"),
        (2, "c©0123456789èd"),
        (3, " 0123456789"),
        (4, None),
        (5, " "),
    ]
    stripped_df = strip_repeats(documents(spark, rows), min_length=10)
    assert stripped_df.dtypes == documents(spark, []).dtypes
    expected = [(1, "ab", 2), (2, "cd", 2), (4, None, None), (5, " ", 1)]
    assert collect_sorted_tuples(stripped_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize(("size", "bucket_size"), [(200, 512), (16, 6)])
def test_repeat_groups_match_maximal_repeats(spark, size, bucket_size):
    rows, groups = make_corpus_with_repeats(size), defaultdict(list)
    rows += [(len(rows) + n, f"{n}{rows[7][1] * 2}{rows[9][1]}") for n in range(2)]
    for row in find_repeat_groups(documents(spark, rows), size, bucket_size).collect():
        groups[row.group_id, row.length].append((row.doc_id, row.start))
    expected = reference_maximal_repeats([text.encode() for _, text in rows], size)
    actual = sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    )
    assert actual == sorted(
        (length, sorted(positions)) for length, positions in expected
    )


def test_find_repeat_groups_handles_edge_cases(spark):
    long_text = dict(edge_case_rows())[2**62]
    groups_df = find_repeat_groups(
        with_clashing_columns(documents(spark, [*edge_case_rows(), (None, long_text)]))
    )
    actual = [
        row
        for row in collect_sorted_tuples(groups_df, "doc_id", "start", "length")
        if row[0] != -6
    ]
    assert actual == [(doc_id, 0, len(long_text.encode())) for doc_id in (None, 2**62)]
