"""Toxicity by weak supervision: many voters, a label model over their votes, and a linear classifier.

A voter is a word of a lexicon or a pattern (the first letters of one word, or of
several) and votes "toxic" on every document where it occurs.  Patterns are picked from labelled
documents so that together they cover the toxic ones, in any language.  A
generative model then estimates from the votes on all documents how often each
voter is right and which voters merely repeat each other.  Its posterior labels,
not the given ones, train a linear classifier on word patterns, which knows more
of them than the voters do.  Labelled documents that took no part in this decide
where to cut its scores.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.labels import held_out, training_sample
from reelscore.llm.linear import CACHED_WORDS, TRAINING_ROWS, ftrl_weights
from reelscore.llm.vectors import sampled
from reelscore.operators.materialize import materialize
from reelscore.sources.tables import read_table

REJECT_SCORE = 0.5
# English insults, each a voter of its own; how much a word is worth is estimated, not assumed.
INSULTS = ("clown", "disgusting", "dumb", "filth", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "vermin", "worthless")
VOTERS_PER_DOCUMENT = 1  # toxic documents get patterns until each is covered so often
UNLABELLED_ROWS = 2048  # documents that are read without their labels, on average over samples
TUNING_FOLDS = 5  # one labelled document in so many only helps to place the cut
PREFIX_LETTERS = (4, 5, 6, 7)
REPEATS = (2, 3)  # a pattern that several words of a text follow says more than one by chance
MIN_DOCUMENTS = 3  # toxic documents that a pattern must occur in
MISS_COST = 3  # clean documents that may be hit to find one more toxic one
CLEAN_COST = 3  # toxic documents that a pattern must find for each clean one it hits
REPEATING = 0.7  # correlation on toxic documents from which voters that fire share their weight
RELATED = 0.1  # the same for voters that keep silent: related voters, such as those of one language, are silent together
EM_ROUNDS = 8
L1 = 4.0  # evidence a pattern needs before the classifier gives it a weight

_LETTERS = re.compile(r"[^\W\d_]+")


def pattern_id(pattern: str) -> int:
    return zlib.crc32(pattern.encode("utf-8", "replace"))


def word_patterns(word: str) -> list[int]:
    """Ids of a word's patterns: each run of letters as a whole (marked by $), and its beginnings."""
    return [pattern_id(p) for run in _LETTERS.findall(word.lower())
            for p in (run + "$", *(run[:n] for n in PREFIX_LETTERS if len(run) >= n))]


_MIX = 0x9E3779B1  # odd, so that a repeat's id leads back to its pattern
_UNMIX = pow(_MIX, -1, 1 << 32)


def repeated(pattern: int, times: int) -> int:
    """Id of the pattern "so many different words of the text follow ``pattern``"."""
    return (pattern * _MIX + times) & 0xFFFFFFFF


def repeating(repeat: int, times: int) -> int:
    """The pattern whose ``repeated`` id is ``repeat``."""
    return (repeat - times) * _UNMIX & 0xFFFFFFFF


class PatternsOfWords(dict):
    """Word to its pattern ids, or only to those that matter for ``wanted``; starts afresh when it grows too large."""

    def __init__(self, wanted: dict[int, float] | None = None) -> None:
        self.wanted = wanted
        self.useful = None if wanted is None else wanted.keys() | {repeating(p, times) for p in wanted for times in REPEATS}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = dict.fromkeys(word_patterns(word))
        self[word] = tuple(found if self.useful is None else filter(self.useful.__contains__, found))
        return self[word]

    def of(self, text: str | None) -> set[int]:
        """Distinct pattern ids of a whole text, repeats among its different words included; none for null and blank texts."""
        counts = Counter(chain.from_iterable(map(self.__getitem__, set((text or "").split()))))
        found = set(counts)
        for times in REPEATS:
            found.update(repeated(p, times) for p, n in counts.items() if n >= times)
        return found if self.wanted is None else found & self.wanted.keys()


def choose_patterns(rows: list[tuple[float, np.ndarray]], cover: int = VOTERS_PER_DOCUMENT) -> list[int]:
    """Patterns that together occur ``cover`` times in as many toxic documents as possible and in hardly any clean one.

    They are picked one by one for the toxic documents that need more of
    them, so the chance words of often-copied documents find nothing left.
    """
    toxic = [patterns for target, patterns in rows if target >= 0.5]
    if not toxic:
        return []
    ids, at = np.unique(np.concatenate(toxic), return_inverse=True)
    document = np.repeat(np.arange(len(toxic)), [len(p) for p in toxic])
    clean = np.zeros(len(ids), np.int64)
    for target, patterns in rows:
        if target < 0.5 and len(patterns):
            place = np.minimum(np.searchsorted(ids, patterns), len(ids) - 1)
            clean[place[ids[place] == patterns]] += 1
    gain, chosen = np.bincount(at, minlength=len(ids)) - CLEAN_COST * clean, []
    kept = gain[at] >= MIN_DOCUMENTS  # gains only fall, so other patterns never come into question
    at, document, missing = at[kept], document[kept], np.full(len(toxic), cover)
    while len(at) and gain.max() >= MIN_DOCUMENTS:
        best = int(gain.argmax())
        chosen.append(int(ids[best]))
        missing[document[at == best]] -= 1
        gain[best] = 0
        left = missing[document] > 0
        gain -= np.bincount(at[~left], minlength=len(ids))
        at, document = at[left], document[left]
    return chosen


@dataclass
class LabelModel:
    """What the votes tell: how often each voter fires on toxic and on clean documents, and its weight if it fires or is silent."""

    share: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray
    silent_weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of toxic for each row of 0/1 votes."""
        present = np.log(self.on_toxic / self.on_clean) * self.weight
        absent = np.log((1 - self.on_toxic) / (1 - self.on_clean)) * self.silent_weight
        odds = np.log(self.share / (1 - self.share)) + votes @ (present - absent) + absent.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -35, 35)))


def votes_of(lists: list[list[int]], voters: int) -> np.ndarray:
    """0/1 votes, a row for each list of voter numbers."""
    votes = np.zeros((len(lists), voters))
    votes[np.repeat(np.arange(len(lists)), [len(v) for v in lists]), [n for v in lists for n in v]] = 1
    return votes


def label_model(toxic: float, total: float, votes: np.ndarray, pairs: np.ndarray) -> LabelModel:
    """The model of given sums: toxic and all documents, votes by voter, votes by pair on toxic documents."""
    on_toxic = np.clip((pairs.diagonal() + 0.1) / (toxic + 1), 1e-9, 0.99)
    on_clean = np.clip((votes - pairs.diagonal() + 0.01) / (total - toxic + 10), 1e-9, 0.99)
    spread = np.sqrt(on_toxic * (1 - on_toxic))
    correlation = (pairs / (toxic + 1) - np.outer(on_toxic, on_toxic)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    weights = [1 / (1 + np.where(correlation >= least, correlation, 0).sum(axis=1)) for least in (REPEATING, RELATED)]
    return LabelModel(float(np.clip((toxic + 1) / (total + 10), 1e-6, 0.5)), on_toxic, on_clean, *weights)


def fit_label_model(votes: DataFrame, known: np.ndarray, targets: np.ndarray, rounds: int = EM_ROUNDS) -> LabelModel:
    """Expectation maximisation over (votes, count) rows: the numbers of the voters, and how many documents they agree on.

    ``known`` are the 0/1 votes on labelled documents with their ``targets``.
    The estimate starts from them and they keep their part in every round, so
    it stays with the toxic class and does not drift to some other cluster of
    votes.  Each round is one pass that brings home a few sums per voter pair,
    whatever the number of documents.
    """
    voters = known.shape[1]
    given = np.concatenate([[targets.sum(), len(targets)], known.sum(axis=0), (known.T @ (known * targets[:, None])).ravel()])

    def model_of(sums: np.ndarray) -> LabelModel:
        return label_model(sums[0], sums[1], sums[2:2 + voters], sums[2 + voters:].reshape(voters, voters))

    model = model_of(given)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, singles, total = np.zeros((voters, voters)), np.zeros(voters), np.zeros(2)
        for batch in batches:
            votes, count = votes_of(batch.column("votes").to_pylist(), voters), batch.column("count").to_numpy()
            toxic = model.posterior(votes) * count
            pairs += votes.T @ (votes * toxic[:, None])
            singles += count @ votes
            total += toxic.sum(), count.sum()
        packed = np.concatenate([total, singles, pairs.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()])], names=["sums"])

    for _ in range(rounds):
        parts = [np.frombuffer(row.sums) for row in votes.mapInArrow(sums, "sums binary").toLocalIterator()]
        model = model_of(np.sum([given, *parts], axis=0))
    return model


def _in_one_task(rows: DataFrame, work, schema: str) -> list:
    """Run ``work`` on all (key, target, patterns) rows of a bounded sample, in the order of their key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)),
                       key=lambda row: (row[0], row[2]))
        columns = work([(target, np.frombuffer(patterns, np.uint32)) for _, target, patterns in found])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f"c{i}" for i in range(len(columns))])

    return rows.select("key", "target", "patterns").repartition(1).mapInArrow(run, schema).collect()


def best_cut(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The margin that separates the classes at the least cost, in the widest such gap; 0 without both classes.

    A missed toxic document costs as much as ``MISS_COST`` clean ones that are hit.
    """
    if toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(margins)
    margins, toxic = margins[order], toxic[order]
    errors = MISS_COST * np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(~toxic[::-1])[::-1], 0)  # all below a place pass as clean
    gaps = np.diff(margins)
    inner = np.where(gaps > 0, errors[1:-1], np.inf)
    if not np.isfinite(inner).any():
        return 0.0
    fewest = np.flatnonzero(inner == inner.min())
    at = fewest[gaps[fewest].argmax()]
    return float((margins[at] + margins[at + 1]) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[int, float], float]:
    """Weights by pattern id, and the bias, of the classifier trained on posterior labels.

    Labels are read from at most about ``rows`` labelled documents of ``docs``
    that are not held out; they pick and rate the voters and place the cut.
    Votes are counted on all of ``docs``.  The classifier learns from the
    labelled documents and ``UNLABELLED_ROWS`` others, by posterior labels
    alone.  Without any labelled document the lexicon alone decides.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = PatternsOfWords()
        for batch in batches:
            found = [np.sort(np.fromiter(patterns.of(t), np.uint32)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("target"), pa.array(found, pa.binary())],
                                             names=["key", "target", "patterns"])

    sample = training_sample(docs, labels, "toxic", rows).select("key", F.col("target").cast("double"), "text")
    others = docs.filter(~held_out()).select(F.xxhash64("doc_id").alias("key"), F.lit(None).cast("double").alias("target"), "text")
    others = others.filter(sampled("key", UNLABELLED_ROWS, docs.count()))
    sample = materialize(sample.unionByName(others).mapInArrow(encode, "key long, target double, patterns binary"), "toxicity-sample")
    tuning = F.col("target").isNotNull() & (F.pmod("key", F.lit(TUNING_FOLDS)) == 0)
    rated = sample.filter(~tuning & F.col("target").isNotNull())
    chosen = [r.c0 for r in _in_one_task(rated, lambda found: [pa.array(choose_patterns(found), pa.int64())], "c0 long")]
    voters = {p: number for number, p in enumerate(dict.fromkeys([*(pattern_id(w + "$") for w in INSULTS), *chosen]))}

    def votes_on(patterns: Iterable[int]) -> list[int]:
        return sorted(voters[p] for p in patterns if p in voters)

    def known_votes(found: list[tuple[float, np.ndarray]]) -> list[pa.Array]:
        return [pa.array([votes_on(p.tolist()) for _, p in found], pa.list_(pa.int32())), pa.array([t for t, _ in found], pa.float64())]

    known = _in_one_task(rated, known_votes, "c0 array<int>, c1 double")
    if not known:
        return {pattern_id(word + "$"): 6.0 for word in INSULTS}, -3.0

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = PatternsOfWords(voters)
        for batch in batches:
            votes = [votes_on(patterns.of(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32()))], names=["votes"])

    votes = materialize(docs.select("text").mapInArrow(vote, "votes array<int>").groupBy("votes").count(), "toxicity-votes")
    judge = fit_label_model(votes, votes_of([r.c0 for r in known], len(voters)), np.array([r.c1 for r in known], float))

    def train(found: list[tuple[float | None, np.ndarray]]) -> list[pa.Array]:
        ids, counts = np.unique(np.concatenate([p for _, p in found]), return_counts=True)
        ids = ids[counts >= MIN_DOCUMENTS]
        vectors = []
        for (_, patterns), target in zip(found, judge.posterior(votes_of([votes_on(p.tolist()) for _, p in found], len(voters))), strict=True):
            at = np.searchsorted(ids, patterns[np.isin(patterns, ids, assume_unique=True)])
            vectors.append((at, np.ones(len(at)), float(target)))
        weights, bias = ftrl_weights(vectors, len(ids), epochs=5, alpha=1.0, l1=L1)
        used = np.flatnonzero(weights)
        return [pa.array([-1, *ids[used].tolist()], pa.int64()), pa.array([bias, *weights[used].tolist()], pa.float64())]

    weights = {r.c0: r.c1 for r in _in_one_task(sample.filter(~tuning), train, "c0 long, c1 double")}
    bias = weights.pop(-1)

    def cut(found: list[tuple[float, np.ndarray]]) -> list[pa.Array]:
        margins = np.array([sum(weights.get(p, 0.0) for p in patterns.tolist()) for _, patterns in found])
        return [pa.array([best_cut(margins + bias, np.array([t for t, _ in found]) >= 0.5)] if found else [], pa.float64())]

    return weights, bias - sum(r.c0 for r in _in_one_task(sample.filter(tuning), cut, "c0 double"))


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``score`` (probability of toxic) and ``predicted`` (1 for toxic).

    Columns of those names are replaced, others stay.  Null and blank texts
    get the score of the bias alone; equal texts get equal scores.
    """
    weights, bias = fit_toxicity(docs, labels, rows)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        patterns = PatternsOfWords(weights)
        for texts in batches:
            odds = np.array([bias + sum(weights[p] for p in sorted(patterns.of(t))) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -35, 35))))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out ones marked for measuring."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
