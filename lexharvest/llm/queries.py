"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from lexharvest.llm import (
    decontamination,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    url_filters,
    warc,
)
from lexharvest.llm.frames import read, save, to_utf8_bytes
from lexharvest.llm.lexicon_learning import learn_lexicon
from lexharvest.llm.tokens import Encoder
from lexharvest.llm.url_filters import ALLOW, BLOCK
from lexharvest.sources.tables import repartition_small_scan
from lexharvest.workspace import new_scratch_path

SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# If no site rule matches, block adult, advertising, gambling and spam hosts, and non-content pages.
URL_PATTERNS = (
    (BLOCK, "||adult-"),
    (BLOCK, "||ads-"),
    (BLOCK, "||ads."),
    (BLOCK, "||casino-"),
    (BLOCK, "||spam-"),
    (BLOCK, "-bets."),
    (BLOCK, "-pills."),
    (BLOCK, "/cart/*?add="),
    (BLOCK, "/login^"),
    (BLOCK, "^sessionid="),
    (BLOCK, ".exe|"),
)

TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 24


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, allow/block verdict and matching rule or pattern."""
    sites = url_filters.create_rules_df(spark, SITE_RULES, "verdict", "host", "path")
    patterns = url_filters.create_rules_df(spark, URL_PATTERNS, "verdict", "pattern")
    rules = url_filters.compile_site_rules(sites).union(
        url_filters.compile_pattern_rules(patterns)
    )
    urls = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.filter_urls(urls, rules).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archives = warc.write_archives(
        read(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    return warc.resolve_revisits(warc.read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained with a third of the labels held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    training_labels = read(spark, data_dir, "labels").filter(~held_out)
    lexicon = learn_lexicon(read(spark, data_dir, "documents"), training_labels)
    return toxicity.score_toxicity(_read_documents(spark, data_dir), lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is removed as 200-byte repeats, and a digest of the rest."""
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return repeats.annotate_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        length(to_utf8_bytes()).cast("bigint").alias("n_bytes"),
        n_removed.cast("bigint").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.as_hex(col("fingerprint")))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, match position and distance."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after adding a 25th."""
    summaries = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8_bytes()).cast("bigint") + 8).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(summaries, NUM_SHARDS)
    return assigned.withColumn(
        "grown_shard", sharding.compute_shard_id("doc_id", NUM_SHARDS + 1)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum, sequence id and offset."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir), Encoder(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stats and whether it passes the base rules and language cutoffs."""
    docs = _read_documents(spark, data_dir).select("doc_id", "lang", "text")
    doc_stats = save(quality.add_text_stats(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(doc_stats, read(spark, data_dir, "labels"))
    return quality.apply_quality_rules(doc_stats, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"))
