"""Filter low-quality documents with rules calibrated to bound the false rejection rate.

The rules' cutoffs tighten together over a grid of levels that is fixed before any label is seen,
so all labelled documents serve as a holdout set. In each stratum the levels are tested in order,
using an exact binomial bound on the false rejection rate, until one fails. Fixed-sequence testing
needs no multiple-testing correction, and the significance level is split equally across strata
(Bonferroni). This is "Learn then Test" (Angelopoulos et al., 2021).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import exp, isqrt, lgamma, log, log1p
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    get,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lexharvest.llm.frames import flat_map, map_text_bytes, save, unpack_row, pack_row
from lexharvest.llm.stretches import stretches
from lexharvest.primitives.relational import filter_without_pushdown, lookup

REPEAT_WINDOW = 8

_WHITESPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
_WINDOW_WEIGHTS = np.cumprod(np.full(REPEAT_WINDOW, 1_000_003))

_CUTOFFS_SCHEMA = (
    "stratum string, level int, good bigint, good_rejected bigint, bad bigint, "
    "bad_rejected bigint, false_rejection_bound double"
)


class TextStats(NamedTuple):
    """Text statistics used by the quality rules. Words are separated by ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated n-gram of REPEAT_WINDOW words
    n_lines: int  # non-blank lines
    n_digits: int
    n_capital_words: int  # words containing A-Z but no a-z
    n_doubled_words: int  # words identical to the previous word


class QualityRule(NamedTuple):
    """Rejects a text if ``counted / per`` exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    counted: str
    per: str
    lenient: float
    strict: float


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.5, 0.01),
    QualityRule("capitals", "n_capital_words", "n_words", 0.95, 0.1),
    QualityRule("doubled_words", "n_doubled_words", "n_words", 0.9, 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    QualityRule("digits", "n_digits", "word_chars", 0.9, 0.2),
    QualityRule("long_words", "word_chars", "n_words", 60.0, 10.0),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the fixed base rules, the calibrated rules and the false rejection guarantee.

    With probability ``confidence``, across all strata simultaneously, the calibrated rules reject
    at most ``max_false_rejection`` of the good texts that pass the base rules. This assumes that
    the labelled texts are a random sample of their stratum.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    rules: tuple[QualityRule, ...] = RULES
    levels: int = 24
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def cutoff(self, rule: QualityRule, level: Column) -> Column:
        """Return the rule's cutoff at ``level`` (1 is the most lenient), or null at level 0."""
        grid = np.geomspace(rule.lenient, rule.strict, self.levels)
        return get(
            expr(f"array({', '.join(f'{value}D' for value in grid)})"), level - 1
        )


def count_text(text: bytes) -> TextStats:
    """Compute the ``TextStats`` of a whole text."""
    # Encode each word as the position of its first occurrence.
    first_positions = {}
    positions = count()
    id_chunks = []
    capital_words = 0
    for chunk_words in map(bytes.split, stretches(text)):
        id_chunks.append(
            np.fromiter(
                map(first_positions.setdefault, chunk_words, positions), np.int64
            )
        )
        capital_words += sum(map(bytes.isupper, chunk_words))
    word_ids = np.concatenate(id_chunks)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStats(
        n_words=len(word_ids),
        word_chars=len(text.translate(None, _WHITESPACE + _CONTINUATION_BYTES)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_ids),
        n_lines=len(lines),
        n_digits=len(text) - len(text.translate(None, _DIGITS)),
        n_capital_words=capital_words,
        n_doubled_words=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
    )


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``TextStats`` columns and a ``text_hash``, so later steps do not need the text.

    Null text is treated as empty. All rows, including duplicates, are preserved with their other
    columns. The added columns overwrite any with the same name.
    """
    stats = map_text_bytes(
        count_text, ", ".join(f"{name} bigint" for name in TextStats._fields)
    )
    return unpack_row(
        docs.select(pack_row(), stats.alias("counts")),
        **{name: col("counts")[name] for name in TextStats._fields},
        text_hash=xxhash64("row.text"),
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on the rate at confidence ``1 - alpha``."""
    if events >= trials:
        return 1.0
    log_comb = lgamma(trials + 1) - lgamma(events + 1) - lgamma(trials - events + 1)
    # Truncate the tail where its terms fall below floating-point precision.
    tail_counts = np.arange(events, max(0, events - 12 * isqrt(events) - 50), -1)
    low, high = events / trials, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        pmf = exp(log_comb + events * log(rate) + (trials - events) * log1p(-rate))
        ratios = tail_counts / (trials - tail_counts + 1) * (1 - rate) / rate
        is_below_bound = pmf * (1 + np.cumprod(ratios).sum()) > alpha
        low, high = (rate, high) if is_below_bound else (low, rate)
    return high


def calibrate_cutoffs(
    doc_stats: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Select each stratum's ``level`` using all ``(doc_id, quality)`` labels (1 = good).

    Among the levels that meet the guarantee, selects the one that misclassifies the fewest labelled
    texts, with ties going to the most lenient. Strata with too few labels fall back to level 0,
    which rejects nothing. The result also includes the label and rejection counts, the false
    rejection bound and the level's ``cutoffs`` by rule.

    Duplicate texts count once per label because they are not independent samples. Labels
    containing a null are ignored. A null stratum is treated like any other.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") == 1).alias("is_good")
    ).dropna()
    levels = sequence(lit(1), lit(settings.levels))
    levels_passed = size(
        F.filter(levels, lambda level: _first_failed_rule(settings, level).isNull())
    )
    texts = doc_stats.select(
        "doc_id",
        _stratum(settings),
        "text_hash",
        when(~_fails_base_rules(settings), levels_passed).alias("passed"),
    )
    histograms = save(
        filter_without_pushdown(texts, col("passed").isNotNull())
        .join(valid_labels, "doc_id")
        .groupBy("stratum", "is_good", "passed")
        .agg(count_distinct("text_hash").alias("texts"))
        .groupBy("stratum")
        .agg(collect_list(struct("is_good", "passed", "texts")).alias("tallies"))
    )
    alpha = (1 - settings.confidence) / max(1, histograms.count())

    def calibrate_stratum(stratum: str | None, histogram: list[dict]) -> list[tuple]:
        return [(stratum, *select_cutoff_level(histogram, alpha, settings))]

    cutoffs = [
        settings.cutoff(rule, col("level")).alias(rule.name) for rule in settings.rules
    ]
    return save(
        flat_map(histograms, calibrate_stratum, _CUTOFFS_SCHEMA).withColumn(
            "cutoffs", struct(*cutoffs)
        )
    )


def select_cutoff_level(
    histogram: list[dict], alpha: float, settings: QualitySettings
) -> tuple:
    """Return a stratum's best level, its label and rejection counts, and its false rejection bound.

    ``histogram`` holds the number of ``texts`` by ``is_good`` and number of levels ``passed``.
    """

    def count_rejected(is_good: bool, level: int) -> int:
        return sum(
            row["texts"]
            for row in histogram
            if row["is_good"] == is_good and row["passed"] < level
        )

    n_good = count_rejected(True, settings.levels + 1)
    n_bad = count_rejected(False, settings.levels + 1)
    bounds = [0.0]
    for level in range(1, settings.levels + 1):
        bound = binomial_upper_bound(count_rejected(True, level), n_good, alpha)
        if bound > settings.max_false_rejection:
            break
        bounds.append(bound)
    best = min(
        range(len(bounds)),
        key=lambda level: count_rejected(True, level) - count_rejected(False, level),
    )
    return (
        best,
        n_good,
        count_rejected(True, best),
        n_bad,
        count_rejected(False, best),
        bounds[best],
    )


def apply_quality_rules(
    doc_stats: DataFrame,
    cutoffs: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` and ``kept`` to the output of ``add_text_stats``.

    A text fails the base rules if it has too few words (including null and empty texts) or too many
    words in repeated n-grams. ``failed_rule`` is the first rule it fails at its stratum's level; a
    value equal to the cutoff passes. Only the base rules apply in strata that ``calibrate_cutoffs``
    has not seen. All rows, including duplicates, are preserved with their other columns. The added
    columns overwrite any with the same name. Empty input returns no rows.
    """
    rows = doc_stats.select(
        pack_row(), "doc_id", _stratum(settings), *TextStats._fields
    )
    base_failed = _fails_base_rules(settings)
    failed_rule = _first_failed_rule(settings, col("level"))
    return unpack_row(
        lookup(
            rows, cutoffs.select("stratum", "level"), ["stratum"], spread_by=["doc_id"]
        ),
        base_failed=base_failed,
        failed_rule=failed_rule,
        kept=~base_failed & failed_rule.isNull(),
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Calibrate the quality rules and return the rows of ``docs`` that pass, unchanged.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join them with
    the rule results.
    """
    required_cols = dict.fromkeys(["doc_id", "text", settings.stratum])
    doc_stats = add_text_stats(docs.select(pack_row(), *required_cols))
    evaluated = apply_quality_rules(
        doc_stats, calibrate_cutoffs(doc_stats, labels, settings), settings
    )
    return unpack_row(filter_without_pushdown(evaluated, col("kept")))


def _stratum(settings: QualitySettings) -> Column:
    return col(settings.stratum).cast("string").alias("stratum")


def _fails_base_rules(settings: QualitySettings) -> Column:
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (n_words < settings.min_words) | (
        100 * n_repeated > settings.max_repeat_percent * n_words
    )


def _first_failed_rule(settings: QualitySettings, level: Column) -> Column:
    def check_rule(rule: QualityRule) -> Column:
        ratio = try_divide(rule.counted, rule.per)
        return when(ratio > settings.cutoff(rule, level), rule.name)

    return coalesce(*map(check_rule, settings.rules))


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    A hash check rules out repeats in most texts. The rest are counted using exact n-gram ids.
    """
    if len(word_ids) <= REPEAT_WINDOW:
        return 0
    hashes = np.sort(np.convolve(word_ids, _WINDOW_WEIGHTS, "valid"))
    if (hashes[1:] != hashes[:-1]).all():
        return 0
    # Two n-grams are equal if both of their halves are, so each pass doubles the width.
    ngram_ids, width = word_ids, 1
    while step := min(width, REPEAT_WINDOW - width):
        _, ngram_ids = np.unique(
            ngram_ids[:-step] * len(word_ids) + ngram_ids[step:], return_inverse=True
        )
        width += step
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return int(
        np.minimum(np.diff(repeat_starts, append=len(word_ids)), REPEAT_WINDOW).sum()
    )
