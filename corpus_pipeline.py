"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the labels and benchmark tables. All stages except the last preserve the input columns. Each accepts
nulls in any column, empty and very long texts, duplicate rows, extra columns of any name and empty
input; see the underlying operator for how these cases are handled.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexharvest.llm import decontamination, packing, quality, repeats, simhash
from lexharvest.llm.frames import read, load_or_compute
from lexharvest.llm.tokens import Encoder
from lexharvest.session import build_session
from lexharvest.sources.tables import repartition_small_scan
from lexharvest.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null texts) or per-language thresholds."""
    return quality.filter_by_quality(
        repartition_small_scan(docs), read(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and drop documents that end up blank."""
    return repeats.strip_repeats(repartition_small_scan(docs), min_length=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    # Without min_words, a short item such as "Yes" would drop every clean document containing it.
    settings = decontamination.MatchSettings(error_percent=20, min_words=5)
    benchmark = read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        repartition_small_scan(docs), benchmark, settings
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 1,024 token ids, with the document segments it contains."""
    return packing.pack_documents(
        repartition_small_scan(docs), Encoder(spark), capacity=1024
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Args:
        work_dir: checkpoint directory; defaults to a new path in the shared scratch directory. Pass
            the directory of an earlier run on the same data to run only its unfinished stages.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work", help="a folder for the stages' results; name it again to resume"
    )
    arguments = parser.parse_args()
    sequences = run(build_session("corpus-pipeline"), arguments.data, arguments.work)
    sequences.write.parquet(arguments.output)
