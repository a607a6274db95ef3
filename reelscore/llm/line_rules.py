"""Quality rules over the lines of a text: a linear-chain CRF marks each line as content or boilerplate.

A document is kept if it passes two plain rules on its words and if enough of
its words stand in content lines.  Lines are judged together: Viterbi decoding
finds the most likely sequence of marks, so a doubtful line follows its
neighbours.  The model learns from a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.labels import training_sample
from reelscore.sources.tables import read_table

TRAINING_DOCUMENTS = 4096  # labelled documents that a fit uses at most, on average over samples
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30  # of the words, in windows that the text repeats
WINDOW = 8
MIN_CONTENT_SHARE = 0.5  # of the words, in content lines

SYMBOLS = "#*$%&|<>"
_MARKS = re.compile(r"[#*$%&|<>]|[^\w\s]{2}")
_NUMBERS = re.compile(r"[0-9]+")
_BLANKS = " \t\n\v\f\r"
_LEVELS = 8  # values of one line feature
_FEATURES = 6
_SEGMENT = 64  # lines of a training sequence; longer texts give several
_BATCH_BYTES = 8 << 20


def _level(part: int, whole: int) -> int:
    """0 for none, then 1 to 5 in steps that double from under a sixteenth to a half and more."""
    return 0 if not part else max(1, 5 - max(0, (whole // part).bit_length() - 1))


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line: length, case, symbols, numbers and ending of the line, and whether it came before."""
    rows, seen = [], set()
    for line in lines:
        words, text = line.count(" ") + 1, line.rstrip()
        last = text[-1:]
        ending = 0 if not last else 1 if last in ".!?" else 2 if last.isalpha() else 3 if last.isdigit() else 4
        rows.append((min(words.bit_length(), 7), 2 if line.isupper() else 1 if line[:1].isupper() else 0,
                     _level(len(_MARKS.findall(line)), words), _level(len(_NUMBERS.findall(line)), words), ending, line in seen))
        seen.add(line)
    return np.array(rows, np.uint8).reshape(-1, _FEATURES) + np.arange(0, _FEATURES * _LEVELS, _LEVELS, dtype=np.uint8)


@dataclass
class LineModel:
    """Weights of a two-state chain: state 1 is content.

    ``emission`` adds up over a line's features for content; ``steps[a, b]``
    is the weight of state b after state a.  Without training all lines are content.
    """

    emission: np.ndarray = field(default_factory=lambda: np.zeros(_FEATURES * _LEVELS))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def decode(self, features: np.ndarray) -> list[bool]:
        """The most likely marks (Viterbi); ties go to content."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        other, content, came_from = 0.0, 0.0, []
        for at, weight in enumerate(self.emission[features].sum(axis=1).tolist()):
            if at:
                stay, leave = (other + s00 > content + s10), (other + s01 > content + s11)
                came_from.append((not stay, not leave))
                other, content = max(other + s00, content + s10), max(other + s01, content + s11)
            content += weight
        marks = [content >= other] if len(features) else []
        for step in reversed(came_from):
            marks.append(step[marks[-1]])
        return marks[::-1]


def fit_chain(features: np.ndarray, marks: np.ndarray, weights: np.ndarray, rounds: int = 80, l2: float = 1.0) -> LineModel:
    """Conditional random field by gradient ascent on (sequence, line, feature) with 0/1 marks; ``weights`` 0 is padding."""
    model, real = LineModel(), weights > 0
    both = real[:, 1:]
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (marks[:, :-1][both], marks[:, 1:][both]), 1)
    seen = np.bincount(features[real].ravel(), np.repeat(marks[real], _FEATURES), _FEATURES * _LEVELS)
    speed = [np.full(model.emission.shape, 1e-6), np.full((2, 2), 1e-6)]
    size = features.shape[1]
    for _ in range(rounds):
        score = np.stack([np.zeros(real.shape), model.emission[features].sum(axis=2)], axis=2)
        forward, backward = [score[:, 0]], [np.zeros((len(score), 2))]
        for t in range(1, size):
            step = np.logaddexp(forward[-1][:, 0, None] + model.steps[0], forward[-1][:, 1, None] + model.steps[1]) + score[:, t]
            forward.append(np.where(real[:, t, None], step, forward[-1]))
            after = backward[-1] + score[:, size - t]
            step = np.logaddexp(after[:, 0, None] + model.steps[:, 0], after[:, 1, None] + model.steps[:, 1])
            backward.append(np.where(real[:, size - t, None], step, backward[-1]))
        forward, backward = np.stack(forward, axis=1), np.stack(backward[::-1], axis=1)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
        content = np.exp(forward[..., 1] + backward[..., 1] - total)
        pairs = (forward[:, :-1, :, None] + model.steps + (score + backward)[:, 1:, None, :]) - total[..., None, None]
        expected = np.bincount(features[real].ravel(), np.repeat(content[real], _FEATURES), _FEATURES * _LEVELS)
        gradients = [seen - expected - l2 * model.emission, seen_steps - np.exp(pairs[both]).sum(axis=0) - l2 * model.steps]
        for weight, gradient, past in zip((model.emission, model.steps), gradients, speed):
            past += gradient * gradient
            weight += 0.5 * gradient / np.sqrt(past)
    return model


def fit_lines(texts: list[np.ndarray], good: list[bool]) -> LineModel:
    """Fit on the line features of labelled texts.

    All lines of a good text are content.  A bad text may hold good lines
    too, so each of its lines is first judged by itself, with a model that
    takes all of them for boilerplate; the chain then learns those marks.
    """
    segments = [(rows[i:i + _SEGMENT], label) for rows, label in zip(texts, good) for i in range(0, len(rows), _SEGMENT)]
    if not segments:
        return LineModel()
    features = np.zeros((len(segments), _SEGMENT, _FEATURES), np.int64)
    marks, weights = np.zeros(features.shape[:2], np.int64), np.zeros(features.shape[:2])
    for at, (rows, label) in enumerate(segments):
        features[at, :len(rows)], marks[at, :len(rows)], weights[at, :len(rows)] = rows, label, 1
    alone = fit_chain(features.reshape(-1, 1, _FEATURES), marks.reshape(-1, 1), weights.reshape(-1, 1))
    return fit_chain(features, np.where(marks, 1, alone.emission[features].sum(axis=2) > 0).astype(np.int64), weights)


def train(samples: DataFrame) -> LineModel:
    """Fit on ``samples`` (key, text, target), whose size the caller bounds; the order of rows does not matter."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features((text or "").split("\n")).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.binary()), batch.column("target")],
                                             names=["key", "features", "target"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        model = fit_lines([np.frombuffer(f, np.uint8).reshape(-1, _FEATURES) for _, f, _ in rows], [target > 0 for *_, target in rows])
        yield pa.RecordBatch.from_arrays([pa.array([model.emission.tolist()]), pa.array([model.steps.ravel().tolist()])],
                                         names=["emission", "steps"])

    encoded = samples.select("key", "text", F.col("target").cast("double").alias("target")).mapInArrow(
        encode, "key long, features binary, target double")
    rows = encoded.repartition(1).mapInArrow(fit, "emission array<double>, steps array<double>").collect()
    return LineModel(np.array(rows[0].emission), np.array(rows[0].steps).reshape(2, 2)) if rows else LineModel()


def repeated_words(texts: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """For each text the number of its words that lie in a window of eight words which the text holds twice or more.

    Windows are compared exactly: windows of one, two and four words get
    numbers first, and equal pairs of numbers make equal windows of twice the width.
    """
    sizes = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    numbers = defaultdict(count().__next__)
    same = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, len(text))
    width = 1
    while width < window and len(same) > width:
        same = np.unique(same[:-width] * (len(text) + 1) + same[width:], return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:]) if len(text) >= window else np.empty(0, np.int64)
    if not len(starts):
        return np.zeros(len(texts), np.int64)
    _, group, found = np.unique(text[starts] * (len(text) + 1) + same[starts], return_inverse=True, return_counts=True)
    repeats = starts[found[group] > 1]
    change = np.bincount(repeats, minlength=len(text) + window) - np.bincount(repeats + window, minlength=len(text) + window)
    return np.bincount(text, np.cumsum(change)[:len(text)] > 0, len(texts)).astype(np.int64)


def judge_texts(texts: list[str], model: LineModel) -> dict[str, list]:
    """The columns that ``apply_line_rules`` adds, for a list of texts."""
    words = [text.encode().split() for text in texts]  # bytes are split at exactly the six ASCII blanks
    out = defaultdict(list, n_words=[len(w) for w in words], n_repeat_words=repeated_words(words).tolist())
    for text in texts:
        lines = text.split("\n")
        filled = [bool(line.strip(_BLANKS)) for line in lines]
        content = model.decode(line_features(lines))
        sizes = [len(line) for line in lines]
        whole = sum(size for size, real in zip(sizes, filled) if real)
        out["word_chars"].append(len(text) - sum(map(text.count, _BLANKS)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        with_words = [line for line, real in zip(lines, filled) if real]
        out["n_dup_lines"].append(len(with_words) - len(set(with_words)))
        out["boilerplate_lines"].append([at for at, (mark, real) in enumerate(zip(content, filled), 1) if real and not mark])
        out["content_share"].append(sum(size for size, mark, real in zip(sizes, content, filled) if real and mark) / whole if whole else 0.0)
    return out


ADDED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "boilerplate_lines array<int>, content_share double")


def apply_line_rules(docs: DataFrame, model: LineModel, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``docs``, figures of each text, its boilerplate lines, and whether to keep it.

    A text fails the plain rules (``base_failed``) with fewer than 20 words or
    with over 30 percent of its words in repeated eight-word windows.  Else
    ``kept`` says whether half of its characters, line by line, are content.
    Null texts have no words.  Equal texts get equal results; every row stays.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {name: kind for name, kind in zip(schema.names, schema.types)}
        for batch in batches:
            texts = [text or "" for text in batch.column(len(keep)).to_pylist()]
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= _BATCH_BYTES or end == len(texts):
                    found = judge_texts(texts[start:end], model)
                    kept = [column.slice(start, end - start) for column in batch.columns[:len(keep)]]
                    yield pa.RecordBatch.from_arrays([*kept, *[pa.array(found[c], types[c]) for c in added]], names=[*keep, *added])
                    start, size = end, 0

    added = [part.split()[0] for part in ADDED.split(", ")]
    schema = pa.schema([(c, pa.int64()) for c in added[:5]] + [(added[5], pa.list_(pa.int32())), (added[6], pa.float64())])
    kinds = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [ADDED])
    judged = docs.select(*keep, "text").mapInArrow(judge, kinds)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= MIN_CONTENT_SHARE))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document, by a model of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train(training_sample(docs, read_table(spark, data_dir, "labels"), "quality", TRAINING_DOCUMENTS))
    return apply_line_rules(docs, model, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")
