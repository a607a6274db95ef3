"""Nearest neighbours by multi-index hashing.

Vectors get binary codes: signs after a rotation learned on a sample, so that
few bits differ between near vectors.  A code is cut into bytes and every byte
has its own index.  By the pigeonhole principle, a code within ``8 t + 7`` bits
of the query agrees with it up to ``t`` bits in at least one byte, so probing
those buckets retrieves every code within that radius.  The radius grows until
it covers what neighbours as near as the current tenth can differ by;
candidates are ranked by their true distance.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.llm.vectors import by_length, matrix, usable_vectors, vector_sample
from reelscore.sources.tables import read_table

SHARD_ROWS = 16384
QUERY_ROWS = 32768  # a vector is sent once for so many queries
COVERED = 0.99  # part of the pairs at a distance whose codes the radius for that distance covers
_NEAR_BYTES = [np.array([v for v in range(256) if v.bit_count() <= t], np.uint8) for t in range(9)]


class RotatedCodes:
    """Codes of up to 64 bits, and the radius that a distance calls for."""

    def __init__(self, sample: np.ndarray, rounds: int = 20) -> None:
        self.mean = sample.mean(axis=0)
        centred, width = sample - self.mean, min(64, sample.shape[1])
        axes = np.linalg.svd(centred, full_matrices=False)[2][:width].T
        turn = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):  # turn the axes so that signs lose as little as possible
            flat = centred @ axes
            left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (left @ right).T
        self.axes = axes @ turn
        codes = self.of(sample)
        i, j = np.triu_indices(len(sample), 1)
        apart = np.concatenate([np.linalg.norm(sample[a] - sample[b], axis=1) for a, b in zip(
            np.array_split(i, 64), np.array_split(j, 64), strict=True)]) if len(i) else np.zeros(1)
        bits = np.bitwise_count(codes[i] ^ codes[j]) if len(i) else np.zeros(1)
        order = np.argsort(apart)
        parts = np.array_split(order, min(512, len(order)))
        self.distances = np.array([apart[p[-1]] for p in parts])
        self.radii = np.maximum.accumulate([np.quantile(bits[p], COVERED) for p in parts])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits((vectors - self.mean) @ self.axes > 0, axis=1)
        return np.pad(bits, ((0, 0), (0, 8 - bits.shape[1]))).view(np.uint64).ravel()

    def radius(self, distance: float) -> float:
        at = np.searchsorted(self.distances, distance)
        return self.radii[at] if at < len(self.radii) else 64


def search_shard(codes: RotatedCodes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """(query, id, distance) of the nearest ``k`` rows of one shard for each query, without the query's own row."""
    own, found = codes.of(vectors), []
    parts = own.view(np.uint8).reshape(-1, 8)
    tables = [(np.argsort(parts[:, s], kind="stable"), np.searchsorted(np.sort(parts[:, s]), np.arange(257))) for s in range(8)]
    for query_id, query, code in zip(query_ids, queries, codes.of(queries), strict=True):
        code_bytes = np.array([code]).view(np.uint8)
        for t in range(9):
            probed = [order[starts[v]:starts[v + 1]] for (order, starts), b in zip(tables, code_bytes, strict=True)
                      for v in (_NEAR_BYTES[t] ^ b).tolist()]
            at = np.flatnonzero(np.bincount(np.concatenate(probed), minlength=len(ids)))
            at = at[(np.bitwise_count(own[at] ^ code) <= 8 * t + 7) & (ids[at] != query_id)]
            distance = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], distance))[:k]
            if len(best) == k and codes.radius(distance[best[-1]]) <= 8 * t + 7:
                break
        found += [(int(query_id), int(ids[at[b]]), float(distance[b])) for b in best]
    return found


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest (id, vector) rows of every query by Euclidean distance, nearest first, ties by id.

    Both come from ``usable_vectors``.  Shards of rows meet blocks of queries, so a task's memory is bounded.  A query's neighbours are rows as long as
    itself, never one with its own id; rows that share an id count each.
    Fewer than ``k`` rows are all returned; without rows there is no result.
    """
    nothing = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known, wanted = by_length(rows), by_length(queries)
    return reduce(DataFrame.union, [_search(*known[length], *wanted[length], k) for length in known if length in wanted], nothing)


def _search(rows: DataFrame, n: int, queries: DataFrame, asked: int, k: int) -> DataFrame:
    """The same among ``n`` rows and ``asked`` queries of one length."""
    codes = RotatedCodes(vector_sample(rows, n))
    shards, blocks = -(-n // SHARD_ROWS), -(-asked // QUERY_ROWS)
    number = F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))) for m in (shards, blocks)]
    left = rows.select("id", "vector", number[0], every[1].alias("block"))
    right = queries.select("id", "vector", every[0].alias("shard"), number[1])

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = search_shard(codes, shard["id"].to_numpy(), matrix(shard["vector"]), block["id"].to_numpy(),
                             matrix(block["vector"]), k) if len(shard) and len(block) else []
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    near = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(rows, rows.filter(F.col("id") % 100 == 0))
