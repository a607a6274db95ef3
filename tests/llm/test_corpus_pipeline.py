"""The whole preparation run: every stage's decision takes effect, and clean text comes through."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from reelscore.llm.personal_data import find_personal_data


def test_stages_one_after_the_other(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.01")
        assert docs.columns == columns
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.4 * counts[0]
    assert find_personal_data(docs).filter("size(personal_data) > 0").count() == 0
    packed = run(spark, f"{data_root}/sf0.01")
    assert packed.select("doc_id").distinct().count() == counts[4]
