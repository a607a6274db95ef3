"""Line rules: figures against a plain reading of their definitions, decoding against all sequences, held-out verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelscore.llm import line_rules
from reelscore.llm.labels import held_out, training_sample
from reelscore.llm.line_rules import LineModel, apply_line_rules, fit_chain, line_features, train


def plain_figures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    duplicates = sum(line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


ODD_TEXTS = [None, "", " \n\t\n ", "one", "  nbsp wide \x1cunit", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30,
             "é# ü* <b>\r\n<b>\r\nend", "line\nline\n line\nline", "w" * 200_000, "long text here. " * 20_000]


def test_figures_match_definitions_on_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(line_rules, "_BATCH_BYTES", 500)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b", "c ", "d\n", " ", "a b c d e f g h "]) for _ in range(rng.randrange(200))) for _ in range(80)]
    rows = [(i // 2, text, 1, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, kept string").repartition(3)
    got = apply_line_rules(docs, LineModel(), "doc_id").collect()
    expected = Counter((i, *plain_figures(text)) for i, text, *_ in rows)
    assert Counter(tuple(r)[:6] for r in got) == expected
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed) and r.boilerplate_lines == []
    assert apply_line_rules(docs.limit(0), LineModel(), "doc_id").isEmpty()


def test_decoding_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(1)
    lines = ["A first line.", "MENU | HOME | $$$", "", "12 34", "A first line.", "ends without"]
    features = line_features(lines)
    for _ in range(20):
        model = LineModel(rng.normal(size=48), rng.normal(size=(2, 2)))
        weights = model.emission[features].sum(axis=1)

        def score(marks):
            return sum(w for w, m in zip(weights, marks) if m) + sum(model.steps[a, b] for a, b in zip(marks, marks[1:]))

        assert score([int(m) for m in model.decode(features)]) == pytest.approx(max(map(score, product((0, 1), repeat=len(lines)))))


def test_chain_learns_marks_of_runs_of_lines():
    rng = random.Random(6)
    kinds = {1: ["Some words of a story, told here.", "And they went on, without end."], 0: ["HOME | LOGIN | HELP", "*** $$$ ***"]}
    marks = np.array([[1] * 4 + [0] * 4 if rng.random() < 0.5 else [0] * 4 + [1] * 4 for _ in range(60)])
    features = np.stack([line_features([rng.choice(kinds[m]) for m in row]) for row in marks]).astype(np.int64)
    model = fit_chain(features, marks, np.ones(marks.shape))
    assert [model.decode(f) for f in features] == (marks == 1).tolist()
    assert model.steps[0, 0] + model.steps[1, 1] > model.steps[0, 1] + model.steps[1, 0]


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = apply_line_rules(docs, train(training_sample(docs, labels, "quality", 4096)), "doc_id").filter("not base_failed")
    rows = judged.join(labels, "doc_id").filter(held_out()).select("kept", "quality").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95
    assert train(training_sample(docs, labels.limit(0), "quality", 4096)).decode(line_features(["a"])) == [True]
