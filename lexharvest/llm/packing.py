"""Pack tokenized documents into fixed-length training sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., 2021) plans from a histogram of piece lengths,
so the plan's size depends on the sequence length rather than the corpus size. The n-th piece of a
given length is then assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from lexharvest.llm.frames import (
    arrow_schema,
    to_record_batch,
    get_column_ddl,
    flat_map,
    count_by_group,
    rank_in_groups,
    row_hash,
    save,
    unpack_row,
    to_utf8_bytes,
    pack_row,
)
from lexharvest.llm.tokens import ID_TYPE, Encoder

SEQUENCE_LENGTH = 1024

_PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


class PackingPattern(NamedTuple):
    """A layout of ``(length, count)`` runs shared by ``packs`` sequences of ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` ids.

    Each piece has its ``doc_id``, its ``start`` and ``length`` in tokens, the document's total
    ``doc_tokens``, and its ``ids`` as little-endian 32-bit integers. Null or empty text yields only
    ``eos_id``. Rows with null or duplicate ids are processed too. Other columns are ignored.
    """
    eos = np.array([eos_id], ID_TYPE)

    def split_document(doc_id: object, text: bytes) -> Iterator[tuple]:
        ids = np.concatenate([encoder.encode(text.decode("utf-8", "replace")), eos])
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()

    schema = f"{get_column_ddl(docs, 'doc_id')}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map(
        docs.select("doc_id", to_utf8_bytes().alias("text")), split_document, schema
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Plan the packing by adding each piece, longest first, to the shortest sequence if it fits.

    Sequences that share a pattern are updated in one step. Each length splits at most one pattern
    or creates at most two, so there are at most ``2 * capacity`` patterns.
    """
    heap: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and heap and heap[0].used + length <= capacity:
            used, runs, packs = heapq.heappop(heap)
            assigned = min(packs, remaining)
            if assigned < packs:
                heapq.heappush(heap, PackingPattern(used, runs, packs - assigned))
            piece_counts = dict(runs)
            piece_counts[length] = piece_counts.get(length, 0) + 1
            heapq.heappush(
                heap,
                PackingPattern(used + length, tuple(piece_counts.items()), assigned),
            )
            remaining -= assigned
        # No existing sequence has room, so fill each new sequence before starting the next.
        per_pack = capacity // length
        for count, packs in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if count and packs:
                heapq.heappush(
                    heap, PackingPattern(count * length, ((length, count),), packs)
                )
    return sorted(heap, reverse=True)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Only ``length`` is required. Raises ``ValueError`` if it is null or outside 1 to ``capacity``.
    Other columns are passed through and determine the order of equal-length pieces; the added
    columns overwrite any with the same name. Duplicate pieces each get their own slot. Empty input
    returns no rows.
    """
    rows = save(pieces.select(pack_row(), "length", row_hash().alias("identity")))
    # Map invalid lengths to 0 to limit the histogram to ``capacity + 1`` entries.
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = count_by_group(rows, length_bucket)
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {capacity} tokens")
    placements = list(_iter_placements(shortest_pack_first(histogram, capacity)))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(to_record_batch(placements, arrow_schema(_PLACEMENT_SCHEMA)))
    )
    ranked = rank_in_groups(rows, "length", histogram, col("identity"), "rank")
    return unpack_row(
        ranked.join(broadcast(plan), "length").filter(
            "rank >= first_rank AND rank < end_rank"
        ),
        length=col("length"),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ``pieces`` and concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    is_full = col("length") == capacity
    # Full-length pieces are already complete sequences, so they skip the shuffle.
    sequences = (
        assigned_pieces.filter(~is_full)
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        .union(
            assigned_pieces.filter(is_full).select(
                "sequence_id", "length", array(piece)
            )
        )
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
        call_function(
            "rpad", ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and pack ``docs`` into training sequences that contain each token exactly once."""
    pieces = tokenize_and_split(docs, encoder, capacity)
    return assemble_sequences(assign_pieces_to_sequences(pieces, capacity), capacity)


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple]:
    """Yield one placement per pattern run, with its rank range among pieces of that length."""
    next_rank, sequence_id = Counter(), 0
    for _, runs, packs in patterns:
        offset = 0
        for length, count in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + count * packs, count, sequence_id, offset
            next_rank[length] += count * packs
            offset += count * length
        sequence_id += packs
