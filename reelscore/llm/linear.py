"""Hashed word n-gram logistic regression, trained with follow-the-regularised-leader updates.

A text becomes a sparse vector over a fixed number of hashed features: single
words, pairs of neighbouring words, the same for word shapes (case and symbols
without the letters), and immediate repeats.  Values are shares of the text's
features, so texts of any length compare.  A score is the sparse dot product
of that vector with the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18
CACHED_WORDS = 400_000  # distinct words a task remembers before it starts afresh
TRAINING_ROWS = 8192  # labelled documents that a fit uses at most, on average over samples
EPOCHS = 4

_LETTERS = re.compile(r"[^\W\d_]+")
_RUNS = re.compile(r"(\W)\1+")
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of Fibonacci hashing, 2^64 / golden ratio
_SHARE = 16.0  # scale of a feature's share of the text


def word_shape(word: str) -> str:
    """Case pattern and symbols of a word: ``Don't!!!`` gives ``Aa'a!!``."""
    def cased(found: re.Match) -> str:
        letters = found[0]
        return "A" if letters.isupper() and len(letters) > 1 else "Aa" if letters[0].isupper() else "a"

    return _RUNS.sub(r"\1\1", _LETTERS.sub(cased, word))


class WordCodes(dict):
    """Word to a 64-bit code: hash of the lower-cased word below, hash of its shape above."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = zlib.crc32(word.lower().encode("utf-8", "replace"))
        code |= zlib.crc32(word_shape(word).encode("utf-8", "replace")) << 32
        self[word] = code
        return code


def ngram_features(text: str | None, codes: WordCodes) -> np.ndarray:
    """Hashed feature numbers of a text, repeats included; none for a null or blank text."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint32)
    both = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    found = []
    for salt, part in ((1, both & np.uint64(0xFFFFFFFF)), (3, both >> np.uint64(32))):
        found += [part * np.uint64(8) + np.uint64(salt), (part[:-1] * np.uint64(0x1000193) ^ part[1:]) * np.uint64(8)
                  + np.uint64(salt + 1)]
    found.append(np.full(np.count_nonzero(both[1:] == both[:-1]), 5, np.uint64))
    return (np.concatenate(found) * _MIX >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature number, and the bias."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return self.bias + (float(self.weights[features].sum()) * _SHARE / len(features) if len(features) else 0.0)


def ftrl_weights(vectors: list[tuple[np.ndarray, np.ndarray, float]], size: int, epochs: int = EPOCHS,
                 alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features, and the bias, from (feature numbers, values, target) in the given order.

    Each feature has its own learning rate, which falls with the gradients it
    has seen; ``l1`` keeps features without clear evidence at exactly zero.
    """
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the bias is the last feature

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    vectors = [(np.append(at, size).astype(np.int64), np.append(values, 1.0), target) for at, values, target in vectors]
    for _ in range(epochs):
        for at, values, target in vectors:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - target) * values
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    final = weights(slice(None))
    return final[:-1].astype(np.float32), float(final[-1])


def fit_ftrl(rows: list[tuple[np.ndarray, float]], **settings: float) -> LinearModel:
    """Fit on (feature numbers, target between 0 and 1) rows; without rows every text scores one half."""
    vectors = []
    for features, target in rows:
        at, counts = np.unique(features, return_counts=True)
        vectors.append((at, counts * _SHARE / max(1, len(features)), target))
    return LinearModel(*ftrl_weights(vectors, 1 << FEATURE_BITS, **settings))


def fit_on_sample(samples: DataFrame, featurize: Callable[[], Callable[[str], np.ndarray]], **settings: float) -> LinearModel:
    """Fit on ``samples`` (key, text, target), whose size the caller bounds.

    Tasks turn texts into features where the texts are; one task then makes
    the updates in the order of ``key``, so a retried task fits the same model.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = featurize()
        for batch in batches:
            found = [features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.binary()), batch.column("target")],
                                             names=["key", "features", "target"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)),
                      key=lambda row: (row[0], row[1]))
        model = fit_ftrl([(np.frombuffer(features, np.uint32), target) for _, features, target in rows], **settings)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])],
                                         names=["weights", "bias"])

    encoded = samples.select("key", "text", F.col("target").cast("double").alias("target")).mapInArrow(
        encode, "key long, features binary, target double")
    rows = encoded.repartition(1).mapInArrow(fit, "weights binary, bias double").collect()
    return LinearModel(np.frombuffer(rows[0].weights, np.float32), rows[0].bias) if rows else fit_ftrl([])


def score_column(model: LinearModel, featurize: Callable[[], Callable[[str], np.ndarray]], text: str = "text") -> Column:
    """Probability of the positive class for each text, between 0 and 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = featurize()
        for texts in batches:
            margins = np.array([model.margin(features(t)) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -35, 35))))

    return score(text)
