"""Learn a toxicity lexicon from labelled documents in any language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    log,
    log1p,
    mode,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lexharvest.llm.frames import (
    to_record_batch,
    as_tuples,
    flat_map,
    save,
    split_batches,
    to_utf8_bytes,
)
from lexharvest.llm.toxicity import (
    EXCEPTIONS,
    Lexicon,
    to_normalized_words,
    score_toxicity,
    strip_accents,
)
from lexharvest.primitives.relational import lookup
from lexharvest.sources.tables import repartition_small_scan

# Maximum number of labelled documents sampled for training.
MAX_TRAINING_DOCS = 30_000

# A term's toxic count must exceed its clean count by at least MIN_DEVIATIONS standard deviations,
# and the term must occur in at least MIN_TEXTS toxic texts.
MIN_DEVIATIONS = 2.2
MIN_TEXTS = 3

_STEM_LENGTHS = range(4, 9)
_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.string(), "bare": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> Lexicon:
    """Learn term weights and score calibration from ``(doc_id, toxic)`` labels (1 = toxic).

    Trains on a deterministic sample of at most ``max_training_docs`` labels, which also bounds the
    lexicon size. Terms are normalized words and stems. Labels containing a null are ignored.
    Duplicate texts count once, as toxic if any copy is toxic. If either class is missing, the
    lexicon is empty and produces low scores.
    """
    sample = _sample_training_docs(docs, labels, max_training_docs)
    class_counts = dict(sample.groupBy("is_toxic").count().collect())
    if len(class_counts) < 2:
        return Lexicon({}, exceptions)
    texts = repartition_small_scan(sample)
    lexicon = Lexicon(
        _select_discriminative_terms(texts, class_counts[True] / class_counts[False]),
        exceptions,
    )
    points = (
        score_toxicity(texts, lexicon).select(log1p("density"), "is_toxic").collect()
    )
    intercept, slope = _fit_logistic(*np.array(sorted(points)).T)
    return replace(lexicon, intercept=intercept, slope=slope)


def _sample_training_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` labelled ids and return their distinct texts with ``is_toxic``."""
    valid_labels = labels.select(
        "doc_id", (col("toxic") == 1).alias("is_toxic")
    ).dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    # Downsample first so that the top-k does not collect ``limit`` rows from every task.
    downsampled = valid_labels.where(
        sample_key < 1.1 * limit / max(1, valid_labels.count())
    )
    sampled_labels = broadcast(
        downsampled.orderBy(sample_key, "doc_id", "is_toxic").limit(limit)
    )
    labelled = docs.select("doc_id", to_utf8_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return save(labelled.groupBy("text").agg(F.max("is_toxic").alias("is_toxic")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies per ``(text, is_toxic)`` batch."""
    for batch in split_batches(batches):
        toxic, clean = Counter(), Counter()
        for text, is_toxic in as_tuples(batch):
            words = set(
                to_normalized_words(text.decode("utf-8", "replace"), accents=True)
            )
            (toxic if is_toxic else clean).update(words)
        counts = [
            (word, strip_accents(word), toxic.get(word, 0), clean.get(word, 0))
            for word in toxic.keys() | clean
        ]
        yield to_record_batch(counts, _WORD_COUNTS_SCHEMA)


def _iter_word_contexts(text_id: int, text: bytes) -> Iterator[tuple]:
    """Yield each distinct word with the words before and after its last occurrence."""
    words = to_normalized_words(text.decode("utf-8", "replace"), accents=True)
    for word, neighbours in dict(
        zip(words, zip(["", *words], [*words[1:], ""]))
    ).items():
        yield text_id, word, *neighbours


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its stems (prefixes followed by ``*``)."""
    wildcard = lit("*")
    stems = [
        when(length(word) >= n, concat(word.substr(1, n), wildcard))
        for n in _STEM_LENGTHS
    ]
    return array_compact(array(word, *stems))


def _select_discriminative_terms(
    sample: DataFrame, prior_odds: float
) -> dict[str, float]:
    """Select the words and stems that indicate toxicity, weighted by log-likelihood ratio.

    Candidates are terms that occur mostly in toxic texts. Near-duplicates of a toxic text inflate
    the counts of all its words, but repeat them in the same context. Candidates are therefore
    recounted by context: once for the most common neighbours, plus once for each distinct context
    that differs from those on both sides. Only the best term for each word is kept.
    """
    toxic = col("toxic")
    clean = col("clean")
    term = col("term")
    ratio = (toxic + 0.5) / (clean + 0.5) / prior_odds
    is_discriminative = (toxic - clean >= MIN_DEVIATIONS * sqrt(toxic + clean)) & (
        ratio >= 4
    )

    totals = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = sample.mapInArrow(
        _count_words, from_arrow_schema(_WORD_COUNTS_SCHEMA)
    )
    word_terms = save(word_counts.groupBy("word", "bare").agg(*totals)).withColumn(
        "term",
        explode(
            array_union(_word_and_stems(col("word")), _word_and_stems(col("bare")))
        ),
    )
    candidates = save(
        word_terms.groupBy(term).agg(*totals).where(is_discriminative).drop("toxic")
    )
    word_candidates = save(word_terms.select("word", term).join(candidates, "term"))

    toxic_texts = sample.where("is_toxic").select(
        xxhash64("text").alias("text_id"), "text"
    )
    schema = "text_id bigint, word string, before string, after string"
    occurrences = save(
        flat_map(toxic_texts, _iter_word_contexts, schema).join(word_candidates, "word")
    )
    modal_contexts = occurrences.groupBy(term).agg(
        *(
            mode(side, deterministic=True).alias(f"usual_{side}")
            for side in ("before", "after")
        )
    )
    is_new_context = expr("before != usual_before AND after != usual_after")
    confirmed = (
        lookup(occurrences, save(modal_contexts), ["term"], spread_by=["text_id"])
        .withColumn("context", when(is_new_context, struct("before", "after")))
        .groupBy(term, clean)
        .agg((count_distinct("context") + 1).alias("toxic"), count_distinct("text_id"))
        .toDF("term", "clean", "toxic", "texts")
        .where(is_discriminative & (col("texts") >= MIN_TEXTS))
        .select(term, log(ratio).alias("weight"))
    )
    # Break weight ties by specificity: whole words first, then longer stems.
    sort_key = struct("weight", ~term.endswith("*"), length(term), term)
    best_terms = (
        word_candidates.join(confirmed, "term")
        .groupBy("word")
        .agg(F.max(sort_key).alias("best"))
    )
    return dict(
        sorted(best_terms.select("best.term", "best.weight").distinct().collect())
    )


def _fit_logistic(log_density: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return ``(intercept, slope)``.

    A ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    features = np.column_stack([np.ones_like(log_density), log_density])
    ridge, coefficients = 0.1 * np.eye(2), np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (probs - is_toxic) + ridge @ coefficients
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
