"""Quality classifier: hashed word n-gram logistic regression learned from labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.labels import held_out, training_sample
from reelscore.llm.linear import TRAINING_ROWS, WordCodes, fit_on_sample, ngram_features, score_column
from reelscore.sources.tables import read_table

ACCEPT_SCORE = 0.3  # documents below this probability of being good are rejected


def word_features() -> Callable[[str], np.ndarray]:
    """Featurizer of one task, with its own cache of words."""
    codes = WordCodes()
    return lambda text: ngram_features(text, codes)


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``score`` (probability of good quality) and ``predicted`` (1 to keep, 0 to reject).

    The model learns from at most about ``rows`` labelled documents of
    ``docs`` that are not held out, and reads nothing but their texts.
    Columns named ``score`` or ``predicted`` are replaced; others stay.  Null
    and blank texts get the score of the bias alone.  Without any usable label
    every score is one half.  Equal texts get equal scores.
    """
    model = fit_on_sample(training_sample(docs, labels, "quality", rows), word_features)
    scored = docs.withColumn("score", score_column(model, word_features))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked for measuring."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
