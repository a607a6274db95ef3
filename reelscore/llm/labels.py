"""Labelled documents: which may be learned from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.vectors import sampled

HELD_OUT_FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents at most, without the held-out ones: key, text, target.

    Which ids are taken depends on their hash alone.  The ids are few by
    construction, so they are broadcast and no text is shuffled.  A label
    that is null, or that stands on a row without an id, is not used; an id
    with several labels counts with each.
    """
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    usable = usable.select(F.col("doc_id").alias("key"), F.col(label).alias("target"))
    taken = usable.filter(sampled("key", rows, usable.count()))
    texts = docs.select(F.col("doc_id").alias("key"), "text")
    return texts.join(F.broadcast(taken), "key").select(F.xxhash64("key").alias("key"), "text", "target")
