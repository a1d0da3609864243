"""Assign rows to shards with minimal data movement when shards are added.

Jump consistent hashing (Lamping and Veach, 2014) needs no lookup table: a key's shard depends only
on the key and the number of shards. Going from n shards to n + 1 moves one key in n + 1, all of
them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from lexharvest.llm.frames import count_by_group, rank_in_groups, row_hash, save

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key, in about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(_MULTIPLIER) + np.uint64(1)
        stride = 2.0**31 / ((keys >> np.uint64(33)) + 1.0)
        target = ((shard_ids[active_indices] + 1.0) * stride).astype(np.int64)
        in_range = target < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = target[in_range]
    return shard_ids


def compute_shard_id(key: str, num_shards: int) -> Column:
    """Return the zero-based shard id for each value of the column ``key``.

    Keys are hashed as strings, so widening the column's type does not change the assignment. Null
    is a valid key.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same key, including null, share a shard, and duplicate rows each get their own
    slot. Slot order is pseudorandom but deterministic. Other columns pass through regardless of
    their contents, except that the added columns replace any of the same name. Empty input produces
    empty output.
    """
    sharded = save(df.withColumn("shard", compute_shard_id(key, num_shards)))
    row_key = struct(key, row_hash())
    return rank_in_groups(
        sharded, "shard", count_by_group(sharded, "shard"), row_key, "slot"
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move from ``shard`` to ``grown_shard`` when shards are added."""
    sharded = df.withColumns(
        {
            "shard": compute_shard_id(key, num_shards),
            "grown_shard": compute_shard_id(key, new_num_shards),
        }
    )
    return sharded.filter(col("shard") != col("grown_shard"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and ordered by slot.

    A large shard is written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
