"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints at most three bits apart keep at least two of five bit blocks
equal, so comparing within groups of equal block pairs misses nothing.  There,
each fingerprint's Hamming distances to a set of reference fingerprints (the
pivots) are computed once; a pair whose distances to any pivot differ by more
than three cannot be within three bits, and is discarded without looking at
the fingerprints.  Survivors are verified.  Equal fingerprints are merged
beforehand, and a large group is split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.components import connected_components
from reelscore.operators.materialize import materialize
from reelscore.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PIVOTS = 16
BLOCK_ROWS = 4096  # fingerprints of one group that a task compares with each other
_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and width
_LANES, _ONES = np.arange(8, dtype=np.uint64), np.uint64(0x0101010101010101)  # one bit of each byte
_SHINGLES_AT_ONCE = 255 * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer
    words than a shingle takes form one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    spans = zip(np.concatenate([[0], ends[:-1] + 1]).tolist(), ends[size - 1:].tolist(), strict=False)
    total, counts = len(words) - size + 1, np.zeros((8, 8), np.int64)
    for first in range(0, total, _SHINGLES_AT_ONCE):
        n = min(_SHINGLES_AT_ONCE, total - first)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in islice(spans, n)), np.uint64, n)
        # Byte-wide counters hold up to 255 shingles each before they are added up.
        sums = np.add.reduceat(hashes[:, None] >> _LANES & _ONES, np.arange(0, n, 255), axis=0)
        counts += sums.astype("<u8").view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts.T.ravel() * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _block_keys(max_bits: int) -> Column:
    """Group numbers of a fingerprint: the values of every choice of blocks that ``max_bits`` changes must leave."""
    if not 0 <= max_bits < len(_BLOCKS):
        raise ValueError(f"max_bits must lie between 0 and {len(_BLOCKS) - 1}")

    def value(start: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))

    chosen = combinations(_BLOCKS, len(_BLOCKS) - max_bits)
    return F.array(*(F.xxhash64(F.lit(i), *(value(*block) for block in blocks)) for i, blocks in enumerate(chosen)))


def link_groups(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of equal group within ``max_bits``, directly or by others.

    ``groups`` is sorted.  Rows are compared with the next, the second next
    and so on; pairs that are already connected are passed over.
    """
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    parent, links = np.arange(len(groups)), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    step, at = 1, np.arange(len(groups) - 1)
    while len(at := at[at + step < len(groups)]) and len(at := at[groups[at] == groups[at + step]]):
        apart = at[parent[at] != parent[at + step]]
        near = apart[np.abs(table[apart] - table[apart + step]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        for i in near.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(near) and (parent != (up := parent[parent])).any():
            parent = up
        step += 1
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct, non-null ``fingerprint`` values within ``max_bits`` of each other."""
    keyed = prints.select("fingerprint", F.explode(_block_keys(max_bits)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > BLOCK_ROWS).select(
        "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A row of a large group goes to every pair of blocks that its own block is part of.
    split = keyed.join(large, "key", "left").withColumns({
        "own": F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int"),
        "other": F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))})
    split = split.select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(upto: int) -> pa.RecordBatch:
            pairs = np.array(link_groups(groups[:upto], values[:upto], max_bits), np.int64).reshape(-1, 2)
            ends = values.view(np.int64)[pairs]
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            groups = np.concatenate([groups, batch.column("key").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            open_from = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # its group may go on
            if open_from:
                yield linked(open_from)
                groups, values = groups[open_from:], values[open_from:]
        if len(groups):
            yield linked(len(groups))

    return split.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: the id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints are at most ``max_bits`` apart belong
    together, directly or through others; the group is named by its smallest
    id.  Null and blank texts have fingerprint 0 and are linked like any
    other.  Rows without an id take part, but name no group: if a group has no
    id at all, its ``component_id`` is null.  Repeated rows stay repeated.
    """
    prints = materialize(docs.select(F.col(id_col), fingerprint_column(text_col, shingle_words).alias("fingerprint")),
                         "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written first, so that the join can split a fingerprint that many copies share.
    named = materialize(rooted.join(named, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document in hexadecimal, and its group of near-duplicates."""
    grouped = simhash_groups(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
