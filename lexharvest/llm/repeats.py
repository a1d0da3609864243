"""Exact substring deduplication: remove the long repeated passages found by ``repeat_search``."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length, when

from lexharvest.llm.frames import (
    arrow_schema,
    doc_key,
    unpack_row,
    to_utf8_bytes,
    pack_row,
)
from lexharvest.llm.repeat_search import (
    BUCKET_SIZE,
    MIN_LENGTH,
    SPANS_TYPE,
    RepeatSearch,
    merge_spans,
)
from lexharvest.primitives.relational import filter_without_pushdown


def annotate_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add each text's repeated UTF-8 byte spans as ``removed`` and its remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another
    position in any document. All occurrences are removed, including overlapping ones, and duplicate
    rows count as repeats of each other. Texts are never truncated. Null is treated as empty, and
    texts shorter than ``min_length`` are unchanged. Ids may be null or duplicated. All rows and
    columns are preserved, except that the added columns replace any of the same name. Empty input
    produces empty output.
    """
    return unpack_row(
        _with_repeat_removals(docs, min_length, bucket_size, whole_characters=False),
        removed=coalesce("cut.removed", array()),
        kept=coalesce("cut.kept", to_utf8_bytes("row.text")),
    )


def strip_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans identified by ``annotate_repeats`` from ``text``.

    A whole character is removed if any of its bytes is. Rows left with only whitespace are dropped,
    and ``n_chars`` is updated if the column exists. Rows without repeats are unchanged.
    """
    annotated = _with_repeat_removals(
        docs, min_length, BUCKET_SIZE, whole_characters=True
    )
    kept_text = col("cut.kept").cast("string")
    updates = {"text": coalesce(kept_text, "row.text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(kept_text), "row.n_chars")
    return unpack_row(
        filter_without_pushdown(annotated, kept_text.isNull() | kept_text.rlike(r"\S")),
        **updates,
    )


def _with_repeat_removals(
    docs: DataFrame, min_length: int, bucket_size: int, whole_characters: bool
) -> DataFrame:
    """Return each packed ``row`` with its removal result in ``cut``, null if it has no repeats."""
    repeat_spans = RepeatSearch(min_length, bucket_size).in_documents(docs)
    schema = f"removed {SPANS_TYPE}, kept binary"
    result_type = pa.struct(arrow_schema(schema))
    remove = partial(_remove_spans, widen=whole_characters)

    @arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        results = [
            (
                remove(
                    text.as_py(),
                    span_starts.values.to_numpy(),
                    span_ends.values.to_numpy(),
                )
                if text.is_valid
                else None
            )
            for text, span_starts, span_ends in zip(texts, starts, ends)
        ]
        return pa.array(results, result_type)

    affected_text = when(col("spans").isNotNull(), to_utf8_bytes("row.text"))
    return (
        docs.select(pack_row(), doc_key())
        .join(repeat_spans, "doc", "left")
        .select(
            "row",
            remove_spans_udf(affected_text, "spans.start", "spans.end").alias("cut"),
        )
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, widen: bool
) -> tuple[list, bytes]:
    """Return the merged spans and remaining text. ``widen`` extends spans to whole characters."""
    if widen:
        is_continuation = np.frombuffer(text + b" ", np.uint8) >> 6 == 0b10
        is_continuation[0] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    removed = merge_spans(starts, ends)
    boundaries = [0, *chain.from_iterable(removed), len(text)]
    return removed, b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
