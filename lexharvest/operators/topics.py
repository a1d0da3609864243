"""Topic modeling of summaries using latent semantic analysis (LSA) and k-means.

Short summaries on the same topic often share no words, so clustering raw term vectors works
poorly. The vectors are first projected onto a low-dimensional space that captures word
co-occurrence. Its basis comes from subspace iteration (Halko, Martinsson and Tropp, 2011), which
needs only a few passes over the summaries and never materializes the co-occurrence matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
)

from lexharvest.functions.text import words
from lexharvest.primitives.ordering import top_n_per_group
from lexharvest.schemas import INT, LONG, STRING, conform_to_schema, build_struct
from lexharvest.workspace import checkpoint, checkpoint_and_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPICS_SCHEMA = build_struct(id=LONG, topic=INT, topic_size=LONG, top_words=STRING)

# Number of hash buckets. Feature hashing bounds the model size without discarding any words.
NUM_FEATURES = 1 << 16

# Convergence tolerance: fitting continues while the relative improvement per iteration exceeds it.
TOLERANCE = 0.01


@dataclass(frozen=True)
class _FeatureSpace:
    """The active hash buckets (``slots``) in ascending order, each with a weight and basis row."""

    slots: np.ndarray
    weights: np.ndarray
    basis: np.ndarray

    def _entries(
        self, hashed_docs: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document-term matrix as COO (row, column, value), L2-normalized by row."""
        rows = pc.list_parent_indices(hashed_docs).to_numpy()
        columns = np.searchsorted(self.slots, pc.list_flatten(hashed_docs).to_numpy())
        values = self.weights[columns]
        return rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]

    def pull(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's partial sum of ``A.T @ A @ basis`` for document-term matrix A."""
        partial_sum = np.zeros_like(self.basis)
        for batch in batches:
            rows, columns, values = self._entries(batch["slots"])
            projections = _sparse_dense_matmul(
                rows, columns, values, self.basis, batch.num_rows
            )
            partial_sum += _sparse_dense_matmul(
                columns, rows, values, projections, len(partial_sum)
            )
        column_names = [
            "word",
            *(f"axis_{axis}" for axis in range(partial_sum.shape[1])),
        ]
        yield pa.record_batch(
            [np.arange(len(partial_sum)), *partial_sum.T.copy()], column_names
        )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Project each document onto the basis, yielding its ``id`` and unit ``direction``."""
        for batch in batches:
            projections = _sparse_dense_matmul(
                *self._entries(batch["slots"]), self.basis, batch.num_rows
            )
            norms = np.linalg.norm(projections, axis=1, keepdims=True)
            unit_vectors = projections / np.where(norms > 0, norms, 1)
            embeddings = pa.FixedSizeListArray.from_arrays(
                unit_vectors.ravel(), projections.shape[1]
            )
            columns = [batch["id"], embeddings.cast(pa.list_(pa.float64()))]
            yield pa.record_batch(columns, ["id", "direction"])


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix with ``num_rows`` rows by a ``dense`` matrix."""
    result_columns = [
        np.bincount(rows, values * vector[columns], num_rows) for vector in dense.T
    ]
    return np.column_stack(result_columns).astype(float)


def _fit_feature_space(
    docs_df: DataFrame, space: _FeatureSpace, num_components: int
) -> _FeatureSpace:
    axis_cols = [f"axis_{axis}" for axis in range(space.basis.shape[1])]
    schema = ", ".join(["word bigint", *(f"{axis} double" for axis in axis_cols)])
    prev_objective, improvement = 0.0, 1.0
    while improvement > TOLERANCE:
        product_df = (
            docs_df.select("slots")
            .mapInArrow(space.pull, schema)
            .groupBy("word")
            .sum(*axis_cols)
        )
        product_matrix = np.column_stack(
            product_df.toArrow().sort_by("word").columns[1:]
        )
        basis, singular_values, _ = np.linalg.svd(product_matrix, full_matrices=False)
        space, objective = (
            replace(space, basis=basis),
            singular_values[:num_components].sum(),
        )
        prev_objective, improvement = objective, 1 - prev_objective / objective
    return replace(space, basis=space.basis[:, :num_components])


def _get_top_words(labeled_df: DataFrame, num_words: int) -> DataFrame:
    """Return each topic's top words, favoring those frequent in the topic and rare elsewhere."""
    grouped = labeled_df.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    doc_freq = F.sum("count").over(Window.partitionBy("word"))
    word_counts_df = grouped.count().withColumn("summaries", doc_freq)
    order_by = [desc(col("count") * (col("count") / col("summaries")) ** 2), "word"]
    ranked_words = sort_array(collect_list(struct("place", "word")))
    return (
        top_n_per_group(word_counts_df, ["topic"], order_by, num_words)
        .groupBy("topic")
        .agg(array_join(ranked_words.word, ", ").alias("top_words"))
    )


def discover_topics(
    regulations: DataFrame, num_topics: int = 12, num_top_words: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each summary a ``topic``, along with its ``topic_size`` and ``top_words``.

    All three are null only for a summary with no words. Words are weighted by inverse document
    frequency (IDF), and down-weighted if they are too rare to relate summaries to each other.
    """
    hashed_words = transform(
        "words", lambda word: pmod(F.hash(word), lit(NUM_FEATURES))
    )
    docs_df, num_docs = checkpoint_and_count(
        regulations.filter(col("summary") != "")
        .select("id", array_distinct(words("summary")).alias("words"))
        .withColumn("slots", array_distinct(hashed_words))
    )
    non_empty_df = docs_df.filter(size("slots") > 0)
    bucket_counts = (
        non_empty_df.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    if (num_buckets := bucket_counts.num_rows) == 0:
        return conform_to_schema(docs_df, TOPICS_SCHEMA)
    buckets, doc_freqs = (
        column.to_numpy() for column in bucket_counts.sort_by("slot").columns
    )
    weights = np.log((num_docs + 1) / doc_freqs) * doc_freqs / (doc_freqs + 2)

    # Oversample the subspace so that the retained components converge in fewer iterations.
    num_components = num_topics + num_topics // 2
    random_matrix = np.random.default_rng(seed).normal(
        size=(num_buckets, min(num_buckets, 2 * num_components))
    )
    space = _fit_feature_space(
        non_empty_df,
        _FeatureSpace(buckets, weights, np.linalg.qr(random_matrix).Q),
        num_components,
    )

    embeddings_df = non_empty_df.drop("words").mapInArrow(
        space.place, "id bigint, direction array<double>"
    )
    features_df = checkpoint(
        embeddings_df.select("id", array_to_vector("direction").alias("features"))
    )
    convergence_params = {"tol": TOLERANCE, "maxIter": 2**31 - 1}
    model = KMeans(
        k=num_topics, seed=seed, predictionCol="topic", **convergence_params
    ).fit(features_df)
    assignments_df = model.transform(features_df).select("id", "topic")

    top_words_df = _get_top_words(assignments_df.join(docs_df, "id"), num_top_words)
    topics_df = (
        assignments_df.groupBy("topic")
        .agg(count("*").alias("topic_size"))
        .join(top_words_df, "topic")
    )
    # Safe to broadcast: there is one row per topic, regardless of the number of summaries.
    labeled_df = assignments_df.join(broadcast(topics_df), "topic")
    return conform_to_schema(docs_df.join(labeled_df, "id", "left"), TOPICS_SCHEMA)
