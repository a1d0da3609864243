"""Predict document types and subjects from stored summaries with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    col,
    lit,
    pmod,
    transform,
    when,
)

from lexharvest.functions.text import words
from lexharvest.operators.extraction import DECREE_TYPE_ID, RESOLUTION_TYPE_ID
from lexharvest.schemas import DEFAULT_COMPONENT, TIMESTAMP
from lexharvest.workspace import checkpoint

# Number of feature hashing buckets. Hashing bounds the model size without dropping any words.
NUM_FEATURES = 1 << 18


def _assign_split(test_start_date: str) -> Column:
    is_before_cutoff = col("created_at") < lit(test_start_date).cast(TIMESTAMP)
    return (
        when(col("label").isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )


def classify_summaries(
    labelled: DataFrame, test_start_date: str, smoothing: float = 0.5
) -> DataFrame:
    """Train naive Bayes to predict the integer ``label`` from ``summary``, and score every summary.

    The model is fitted only on labelled rows published before ``test_start_date``, whose ``role`` is
    ``train``. Returns ``id``, ``role``, ``label``, the predicted label as ``suggestion`` and its
    probability as ``confidence``. The last two are null if the training set is empty.
    """
    # Append an empty token so that even a summary without any letters has a feature.
    hash_buckets = transform(
        array_append(words("summary"), ""),
        lambda word: pmod(F.hash(word), lit(NUM_FEATURES)),
    )
    examples = checkpoint(
        labelled.filter(col("summary") != "").select(
            "id",
            _assign_split(test_start_date).alias("role"),
            "label",
            array_distinct(hash_buckets).cast("array<string>").alias("slots"),
        )
    )
    training = examples.filter(col("role") == "train")
    if training.isEmpty():
        scored = examples.withColumns(
            {"suggestion": lit(None), "confidence": lit(None)}
        )
    else:
        indexer = StringIndexer(inputCol="label", outputCol="class").fit(training)
        stages = [
            # All non-empty buckets become features. Smoothing empty ones would favour large classes.
            CountVectorizer(
                inputCol="slots", outputCol="features", vocabSize=NUM_FEATURES
            ),
            NaiveBayes(labelCol="class", smoothing=smoothing),
            IndexToString(
                inputCol="prediction", outputCol="suggestion", labels=indexer.labels
            ),
        ]
        model = Pipeline(stages=stages).fit(indexer.transform(training))
        confidence = array_max(vector_to_array(col("probability")))
        scored = model.transform(examples).withColumn("confidence", confidence)
    return scored.select(
        "id",
        "role",
        "label",
        col("suggestion").cast("int"),
        col("confidence").cast("double"),
    )


def predict_document_types(regulations: DataFrame, test_start_date: str) -> DataFrame:
    """Predict resolution or decree from the summary alone, as a cross-check on ``rtype_id``."""
    rtype = col("rtype_id")
    confidence = col("confidence")
    labelled = regulations.withColumn(
        "label", when(rtype.isin(RESOLUTION_TYPE_ID, DECREE_TYPE_ID), rtype)
    )
    resolution_prob = when(
        col("suggestion") == RESOLUTION_TYPE_ID, confidence
    ).otherwise(1 - confidence)
    predicted_type = when(resolution_prob >= 0.5, RESOLUTION_TYPE_ID).when(
        resolution_prob < 0.5, DECREE_TYPE_ID
    )
    return classify_summaries(labelled, test_start_date).select(
        "id",
        "role",
        predicted_type.alias("predicted_rtype_id"),
        resolution_prob.alias("probability_15"),
    )


def suggest_subjects(
    regulations: DataFrame, component_links: DataFrame, test_start_date: str
) -> DataFrame:
    """Predict a subject for every summary, training on rows with exactly one editor-assigned subject."""
    component = col("components_id")
    subjects = (
        component_links.filter(component != DEFAULT_COMPONENT)
        .groupBy(col("regulations_id").alias("id"))
        .agg(
            when(F.min(component) == F.max(component), F.min(component)).alias("label")
        )
    )
    scored = classify_summaries(
        regulations.join(subjects, "id", "left"), test_start_date
    )
    return scored.withColumnRenamed("suggestion", "suggested_component")
