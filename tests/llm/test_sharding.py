"""Test the invariants of consistent-hash sharding."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from lexharvest.llm import queries, sharding
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support.model import group_by
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    read_rows,
    settings,
    collect_sorted_tuples,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assigned_df) -> None:
    for rows in group_by(
        assigned_df.select("shard", "slot").collect(), "shard"
    ).values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    actual = sharding.jump_hash(np.array(keys, np.uint64), num_shards)
    assert actual.tolist() == [reference_jump_hash(key, num_shards) for key in keys]


def test_resharding_moves_rows_evenly_to_new_shards_only(spark):
    moved_df = sharding.find_rows_to_move(spark.range(60_000), 24, 30, key="id")
    moved_per_shard = Counter(
        shard for (shard,) in moved_df.select("grown_shard").collect()
    )
    assert sorted(moved_per_shard) == list(range(24, 30))
    assert all(1800 < row_count < 2200 for row_count in moved_per_shard.values())


def test_shard_assignments_query_matches_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(row: dict) -> dict:
        key = xxhash.xxh64_intdigest(b"%d" % row["doc_id"], 42)
        text = row["text"].encode()
        shards = {
            "shard": reference_jump_hash(key, 24),
            "grown_shard": reference_jump_hash(key, 25),
        }
        return (
            row
            | shards
            | {"size": len(text) + 8, "text_crc32": zlib.crc32(text), "law": "key"}
        )

    assigned_df = queries.shard_assignments(spark, sample_dir)
    assert_same_rows(
        assigned_df.drop("slot"),
        list(map(build_expected_row, read_rows(sample_dir, "documents"))),
    )
    assert_contiguous_slots(assigned_df)


def test_hot_key_slot_assignment_avoids_skew_and_is_independent_of_partitioning(spark):
    skewed_df = spark.range(9000).withColumn("key", when(col("id") % 3 == 0, col("id")))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assigned_df = sharding.assign_shards(skewed_df, 3, "key")
        assert (
            max(
                n
                for _, n in assigned_df.groupBy(spark_partition_id()).count().collect()
            )
            < 2500
        )
    assert_contiguous_slots(assigned_df)
    reassigned_df = sharding.assign_shards(skewed_df.repartition(5), 3, "key")
    assert collect_sorted_tuples(
        reassigned_df, "id", "shard", "slot"
    ) == collect_sorted_tuples(assigned_df, "id", "shard", "slot")


def test_assign_shards_handles_edge_cases(spark):
    assigned_df = sharding.assign_shards(
        with_clashing_columns(documents(spark, edge_case_rows())), 4
    )
    assert Counter(collect_sorted_tuples(assigned_df, "doc_id", "text")) == Counter(
        edge_case_rows()
    )
    assert len(set(collect_sorted_tuples(assigned_df, "doc_id", "shard"))) == len(
        dict(edge_case_rows())
    )
    assert_contiguous_slots(assigned_df)
    assert_preserves_clashing_columns(assigned_df, "shard", "slot")
    assert sharding.assign_shards(documents(spark, []), 4).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        sharding.write_shards(
            sharding.assign_shards(spark.range(900), 2, "id"), f"{tmp_path}/new"
        )
    files = sorted(tmp_path.glob("new/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))
