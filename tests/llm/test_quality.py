"""Quality classifier: held-out accuracy, odd rows, and what may be learned from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelscore.llm.labels import held_out, training_sample
from reelscore.llm.linear import WordCodes, fit_ftrl, ngram_features, word_shape
from reelscore.llm.quality import document_quality, score_quality


def made_up_rows(n=400):
    """Made-up texts: plain sentences against shouting, symbols and repeats."""
    random, rows = np.random.default_rng(5), []
    words = ["river", "table", "walks", "green", "under", "seven", "light", "and"]
    for i in range(n):
        picked = list(random.choice(words, 30))
        bad = i % 4 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in picked) if bad else " ".join(picked) + ".", int(not bad)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_rows()
    odd = [(1000, None, None), (1001, "", None), (None, "WORD!! WORD!!", None), (1002, "river " * 50_000, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (3, None)], "doc_id long, quality int")
    scored = score_quality(docs, labels)
    found = {r.doc_id: r for r in scored.withColumn("held", held_out()).collect()}
    assert scored.count() == len(rows) + len(odd)
    measured = [found[i].predicted == q for i, _, q in rows if found[i].held]
    assert len(measured) > 40 and np.mean(measured) > 0.95
    assert found[1000].score == found[1001].score and all(0 <= r.score <= 1 for r in found.values())


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, labels).first().score == 0.5
    assert score_quality(docs.limit(0), labels).count() == 0


def test_sample_is_bounded_and_without_held_out_rows(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    taken = training_sample(docs, labels, "quality", 500)
    assert 400 < taken.count() < 600
    held = docs.filter(held_out()).select(F.xxhash64("doc_id").alias("key"))
    assert taken.join(held, "key").count() == 0


def test_features_and_fit():
    assert word_shape("Don't!!!") == "Aa'a!!" and word_shape("|") == "|" and word_shape("NASA,") == "A,"
    codes = WordCodes()
    assert len(ngram_features("one two", codes)) == 6 and len(ngram_features(" \n", codes)) == 0
    good, bad = ngram_features("one two", codes), ngram_features("ONE!! TWO!!", codes)
    model = fit_ftrl([(good, 1.0), (bad, 0.0)] * 20)
    assert model.margin(good) > 0 > model.margin(bad)


def test_registered_job_measures_well(spark, data_root):
    scored = document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter("quality is not null")
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95
