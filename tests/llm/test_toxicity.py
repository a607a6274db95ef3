"""Toxicity: held-out accuracy, the label model, odd rows, no labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelscore.llm.labels import held_out
from reelscore.llm.toxicity import best_cut, choose_patterns, document_toxicity, fit_label_model, pattern_id, score_toxicity


def test_held_out_accuracy_and_odd_rows(spark):
    """Made-up texts: toxic ones hold an insult or a word of an invented family."""
    random, rows = np.random.default_rng(2), []
    words = [f"{a}{b}" for a in "ab ce di fo gu".split() for b in "lor min tas ven".split()]
    for i in range(600):
        picked, toxic = list(random.choice(words, 40)), i % 6 == 0
        if toxic:
            picked[7] = "idiot," if i % 4 == 0 else "zorbag" + random.choice(["ul", "en", "ix"])
        rows.append((i, " ".join(picked), int(toxic)))
    odd = [(1000, None), (1001, " "), (None, "you idiot"), (1002, "ablor " * 50_000)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(4, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).withColumn("held", held_out()).collect()}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([found[i].predicted == t for i, _, t in rows if found[i].held]) > 0.97
    assert found[1000].predicted == found[1001].predicted == found[1002].predicted == 0 and found[None].predicted == 1


def test_lexicon_decides_without_labels(spark):
    docs = spark.createDataFrame([(1, "what a moron"), (2, "what a day")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(docs, none).orderBy("doc_id").collect()] == [1, 0]
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_patterns_cover_toxic_documents_without_chance_words():
    bad, chance, common = pattern_id("bad$"), pattern_id("chance$"), pattern_id("common$")
    copies = [(1.0, np.array(sorted([bad, chance, common]), np.uint32))] * 9
    others = [(1.0, np.array(sorted([bad, common]), np.uint32))] * 5 + [(0.0, np.array([common], np.uint32))] * 50
    assert choose_patterns(copies + others) == [bad] and choose_patterns(others[5:]) == []


def test_label_model_finds_accurate_and_repeating_voters(spark):
    random = np.random.default_rng(0)
    toxic = random.random(20_000) < 0.1
    votes = np.stack([random.random(20_000) < np.where(toxic, a, b) for a, b in ((0.7, 0.01), (0.6, 0.02), (0.5, 0.3))], 1)
    votes = np.column_stack([votes, votes[:, 0]])  # the last voter repeats the first
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    table = spark.createDataFrame([(np.flatnonzero(r).tolist(), n) for r, n in zip(rows, counts.tolist(), strict=True)], "votes array<int>, count long")
    model = fit_label_model(table, votes[:300].astype(float), toxic[:300].astype(float))
    assert abs(model.share - 0.1) < 0.03 and np.allclose(model.on_toxic, [0.7, 0.6, 0.5, 0.7], atol=0.1)
    assert model.weight[0] < 0.6 and model.weight[3] < 0.6 and model.weight[1] == 1


def test_registered_job_leaves_clean_documents_alone(spark, data_root):
    scored = document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").filter("toxic is not null")
    found = {r.toxic: r for r in scored.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[0].share < 0.01 and found[1].share > 0.85


def test_cut_lies_between_the_classes():
    margins, toxic = np.array([-3.0, -1.0, 0.5, 2.0, 2.0]), np.array([False, False, True, True, True])
    assert best_cut(margins, toxic) == -0.25 and best_cut(margins, ~toxic) <= -3.0 + 1.0
    assert best_cut(margins, toxic | True) == 0.0 and best_cut(np.zeros(5), toxic) == 0.0


def test_a_word_keeps_the_patterns_that_only_count_when_repeated():
    from reelscore.llm.toxicity import REPEATS, PatternsOfWords, pattern_id, repeated, repeating
    stem = pattern_id("spam")
    assert all(repeating(repeated(stem, times), times) == stem for times in REPEATS)
    patterns = PatternsOfWords({repeated(stem, 2): 1.0, pattern_id("eggs$"): 1.0})
    assert patterns["spammer"] == (stem,) and patterns["ham"] == ()
    assert patterns.of("spammer spammed eggs") == {repeated(stem, 2), pattern_id("eggs$")}
    assert patterns.of("spammer ham") == set()
