"""Group near-duplicates by SimHash fingerprint, finding every pair within a Hamming distance.

Covering locality-sensitive hashing (Pagh, 2016) gives 2^(r+1) - 1 bit masks such that two
fingerprints within Hamming distance r match under at least one. Only fingerprints that match under
a mask are compared. Oversized buckets are split with covering masks over their remaining bits,
which preserves the guarantee and bounds the work per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    format_string,
    lit,
    map_from_arrays,
    struct,
)

from lexharvest.llm.frames import (
    doc_key,
    flat_map,
    map_text_bytes,
    row_hash,
    save,
    unpack_row,
    pack_row,
)
from lexharvest.primitives.graph import connected_components
from lexharvest.primitives.relational import long_array_literal, lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum number of distinct fingerprints in a bucket before it is split.
BUCKET_SIZE = 512

_SEED = 42
_BUCKET_COLUMNS = ["mask", "masked"]

# Matches up to 64 KB of text, extended to the end of the last word.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than a
    shingle counts as one shingle, and a text without words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask`` so that one excludes any ``radius`` other bits.

    Each bit outside ``base_mask`` is labelled with a non-zero vector of ``radius + 1`` bits, and
    each such vector selects the bits whose label has an odd dot product with it. For any ``radius``
    labels, at least one vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    labels = {bit: vectors[idx % len(vectors)] for idx, bit in enumerate(free_bits)}
    bit_values = {bit: -(1 << bit) if bit == 63 else 1 << bit for bit in free_bits}
    return [
        base_mask
        + sum(
            bit_values[bit]
            for bit in free_bits
            if (labels[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges that preserve the connected components of the near-duplicate graph.

    Distinct ``fingerprint`` values are adjacent if they are within Hamming distance ``radius``.
    Each bucket emits a spanning forest, so it produces fewer edges than it has members.
    """
    bucket_size = max(bucket_size, 1 << radius)
    build_forest = partial(_build_spanning_forest, radius=radius)
    entries, masks, edges = (
        fingerprints.select("fingerprint", lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        extensions = array(
            *(long_array_literal(build_covering_masks(radius, mask)) for mask in masks)
        )
        refined_masks = map_from_arrays(long_array_literal(masks), extensions)[
            col("mask")
        ]
        entries = entries.select(
            "fingerprint", explode(refined_masks).alias("mask")
        ).withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))
        oversized = save(
            entries.groupBy(_BUCKET_COLUMNS).count().filter(col("count") > bucket_size)
        )
        buckets = (
            lookup(
                entries,
                oversized,
                _BUCKET_COLUMNS,
                "left_anti",
                spread_by=["fingerprint"],
            )
            .groupBy(_BUCKET_COLUMNS)
            .agg(collect_set("fingerprint").alias("members"))
            .filter(F.size("members") > 1)
        )
        edges.append(
            flat_map(
                buckets.select("members"), build_forest, "one bigint, other bigint"
            )
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if masks:
            remaining = lookup(
                entries,
                oversized,
                _BUCKET_COLUMNS,
                "left_semi",
                spread_by=["fingerprint"],
            )
            entries = save(remaining.distinct())
    return reduce(DataFrame.union, edges)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Texts are never truncated. Null and blank texts have fingerprint 0 and are matched like
    any other. Duplicate rows are preserved and other columns are ignored. Empty input produces
    empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance, bucket_size)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.doc.doc_id").alias("component_id")
    )
    labelled_clusters = lookup(
        clusters, component_ids, ["root"], spread_by=["fingerprint"]
    )
    grouped = lookup(
        fingerprints, labelled_clusters, ["fingerprint"], spread_by=["doc"]
    )
    return grouped.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``group_near_duplicates`` group.

    Null ids sort last. Rows with the same id and text are deduplicated to one.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, BUCKET_SIZE
    )
    representatives = clusters.groupBy("root").agg(F.min("first")["doc"].alias("doc"))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("tie_break"))
    # Match the key types exactly so the window and the join share one shuffle of the texts.
    join_key = doc_key().cast(representatives.schema["doc"].dataType).alias("doc")
    rows = docs.select(pack_row(), join_key, row_hash().alias("tie_break"))
    deduplicated = rows.withColumn("copy", row_number).filter(col("copy") == 1)
    return unpack_row(deduplicated.join(representatives, "doc"))


def as_hex(fingerprints: Column) -> Column:
    """Format fingerprints as 16 lowercase hexadecimal digits."""
    return format_string("%016x", fingerprints)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = map_text_bytes(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    return save(docs.select(doc_key(), fingerprint_col.alias("fingerprint")))


def _cluster_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and component ``root``.

    All documents with the same fingerprint collapse into a single graph node.
    """
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    nodes = save(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(find_near_duplicate_edges(nodes, radius, bucket_size))
    with_roots = nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return save(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one chunk at a time to bound memory use on long texts."""
    carryover, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = carryover + chunk[0].split()
        if len(words) >= size:
            is_short = False
            yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
        carryover = words[max(0, len(words) - size + 1) :]
    if is_short and carryover:
        yield iter([b" ".join(carryover)])


def _build_spanning_forest(
    members: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from members to the smallest one reachable in steps of at most ``radius`` bits."""
    unvisited = np.sort(np.array(members, np.int64))
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_close = np.bitwise_count((unvisited ^ member).view(np.uint64)) <= radius
            component += unvisited[is_close].tolist()
            unvisited = unvisited[~is_close]
        yield from zip(component[1:], repeat(component[0]))
