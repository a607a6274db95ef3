"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before it kept, from a table in the
session's shared work folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.packing import pack_documents, packing_digest
from reelscore.llm.personal_data import mask_personal_data
from reelscore.llm.quality import score_quality
from reelscore.llm.simhash import simhash_groups
from reelscore.llm.tokens import vocabulary_path
from reelscore.llm.toxicity import score_toxicity
from reelscore.operators.materialize import materialize
from reelscore.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.filter("predicted = 1").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.filter("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without an id cannot be told apart from each other and stay.
    """
    repeats = simhash_groups(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    # Ids alone are compared; written first, so that the join sees how many there are.
    return docs.join(materialize(repeats, "repeated-documents"), "doc_id", "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return packing_digest(pack_documents(docs, vocabulary_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
