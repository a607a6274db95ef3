"""Near-duplicate embeddings by an inverted multi-index.

Each half of the unit vectors has its own codebook, and the pairs of codewords
form a grid of cells.  A vector is at home in one cell and visits others in the
order of their distance from it, until a neighbour at the wanted cosine is
found there with the target probability.  The rows at home in a cell are
compared with its visitors by their true cosine.  Equal vectors are compared as
one.  Links are counted where they are found; only enough of them to connect
each group leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.components import connected_components
from reelscore.llm.vectors import SAMPLE_ROWS, by_length, matrix, usable_vectors, vector_sample
from reelscore.operators.materialize import materialize
from reelscore.sources.tables import read_table

MIN_COSINE = 0.9
CODEWORDS = 8  # of each half, at least; more rows get a finer grid
CODEWORD_SAMPLE = 8  # sampled vectors for each codeword
CELL_ROWS = 4096
REACH = 3.0  # how far to visit, in standard deviations of a neighbour's offset across a cell border
HOME_ROWS, VISITOR_ROWS = 1 << 14, 1 << 16  # rows of one cell that a task compares with each other
_STRIPE = 128
_PLACED = 1 << 22  # distances to codewords held at once
_ROUNDING = 1e-5  # more than single precision errs on a cosine


def _squared(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every codeword."""
    return np.maximum((points ** 2).sum(axis=1)[:, None] - 2 * points @ book.T + (book ** 2).sum(axis=1), 0)


class ProductGrid:
    """Codebooks of both vector halves, learned on a sample."""

    def __init__(self, sample: np.ndarray, codewords: int = CODEWORDS, rounds: int = 15) -> None:
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.half, self.dimension = unit.shape[1] // 2, unit.shape[1]
        self.books = [self._learn(part, codewords, rounds) for part in (unit[:, :self.half], unit[:, self.half:])]

    @staticmethod
    def _learn(part: np.ndarray, codewords: int, rounds: int) -> np.ndarray:
        book = np.random.default_rng(11).permutation(np.unique(part, axis=0))[:codewords]
        for _ in range(rounds):
            nearest = np.concatenate([_squared(p, book).argmin(axis=1) for p in np.array_split(part, 1 + part.shape[0] * len(book) // _PLACED)])
            sums, sizes = np.zeros_like(book), np.bincount(nearest, minlength=len(book))
            np.add.at(sums, nearest, part)
            book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
        return book

    def place(self, unit: np.ndarray, min_cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each vector, and for each the cells that it visits, nearest first; the home cell is the first."""
        limit = (REACH * np.sqrt((2 - 2 * min_cosine) / self.dimension)) ** 2
        homes, cells = [], []
        for rows in np.array_split(unit, 1 + len(unit) * max(map(len, self.books)) // _PLACED):
            home, near = [], []
            for part, book in zip((rows[:, :self.half], rows[:, self.half:]), self.books, strict=True):
                squared, every = _squared(part, book), np.arange(len(rows))
                home.append(squared.argmin(axis=1))
                between = np.sqrt(_squared(book, book))[home[-1]]
                gap = squared - squared.min(axis=1, keepdims=True)
                # Distance to the border between the home codeword's region and each other one.
                border = np.divide(gap, 2 * between, out=np.zeros_like(gap), where=between > 0) ** 2
                border[every, home[-1]] = -1  # nearer than any other
                row, word = np.nonzero(border <= limit)
                near.append((row, word, border[row, word]))
            (row, first, away), (other, second, across) = near
            # Pair the near codewords of both halves, row by row.
            sizes = np.bincount(other, minlength=len(rows))
            times = sizes[row]
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            partner = np.repeat((np.cumsum(sizes) - sizes)[row], times) + step
            row, cell = np.repeat(row, times), np.repeat(first, times) * len(self.books[1]) + second[partner]
            apart = np.repeat(away, times) + across[partner]
            inside = np.maximum(np.repeat(away, times), 0) + np.maximum(across[partner], 0) <= limit
            row, cell, apart = row[inside], cell[inside], apart[inside]
            order = np.lexsort((apart, row))
            homes.append(home[0] * len(self.books[1]) + home[1])
            cells += np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(rows)))[:-1]) if len(rows) else []
        return np.concatenate(homes), cells


def compare_cell(cell: int, at_home: pa.Table, visitors: pa.Table, min_cosine: float) -> pa.Table:
    """Links between the rows at home in a cell and its visitors: (a, null, n) counts, and (a, b, 0) links that connect all linked rows.

    Two rows at home here are each other's visitors and count once.  Rows that
    also meet in the visitor's home cell count in the cell with the smaller number.
    """
    ids = np.concatenate([at_home["id"].to_numpy(), visitors["id"].to_numpy()])
    known, node = np.unique(ids, return_inverse=True)
    copies = np.concatenate([at_home["copies"].to_numpy(), visitors["copies"].to_numpy()])
    rows, others = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (matrix(at_home["vector"]), matrix(visitors["vector"])))
    single_rows, single_others, home, n = rows.astype(np.float32), others.astype(np.float32), visitors["home"].to_numpy(), len(rows)
    # (row, cell) of all cells with smaller numbers that the rows at home here visit, as sorted numbers.
    lower = at_home["lower"].combine_chunks()
    span = int(max(home.max(), cell)) + 1
    visits = np.sort(np.repeat(np.arange(n), lower.value_lengths().to_numpy()) * span + lower.flatten().to_numpy())
    counts, parent, links = np.zeros(len(known)), np.arange(len(known)), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for start in range(0, n, _STRIPE):
        cosine = single_rows[start:start + _STRIPE] @ single_others.T
        i, j = np.nonzero(cosine >= min_cosine - _ROUNDING)
        close, i = cosine[i, j] < min_cosine + _ROUNDING, i + start
        right = (node[i] < node[n + j]) | (home[j] != cell)
        decide = np.flatnonzero(right & close)  # too near the limit for single precision
        right[decide] = (rows[i[decide]] * others[j[decide]]).sum(axis=1) >= min_cosine
        i, j = i[right], j[right]
        if len(visits):
            met = i * span + home[j]
            there = (home[j] < cell) & (visits[np.minimum(np.searchsorted(visits, met), len(visits) - 1)] == met)
            i, j = i[~there], j[~there]
        a, b = node[i], node[n + j]
        counts += np.bincount(a, copies[n + j], len(known)) + np.bincount(b, copies[i], len(known))
        while len(new := np.flatnonzero(parent[a] != parent[b])):
            for p in new[np.unique(b[new], return_index=True)[1]].tolist():
                low, high = sorted((root(a[p]), root(b[p])))
                if low != high:
                    parent[high] = low
                    links.append((a[p], b[p]))
            while (parent != (up := parent[parent])).any():
                parent = up
    ends, some = known[np.array(links, np.int64).reshape(-1, 2)], np.flatnonzero(counts)
    return pa.table({"a": np.concatenate([known[some], ends[:, 0]]), "b": pa.array([None] * len(some) + ends[:, 1].tolist(), pa.int64()),
                     "n": np.concatenate([counts[some].astype(np.int64), np.zeros(len(ends), np.int64)])})


def vector_links(rows: DataFrame, n_rows: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links among ``n_rows`` different vectors (id, vector, copies) of one length, as ``compare_cell`` gives them."""
    codewords = max(CODEWORDS, round((n_rows / CELL_ROWS) ** 0.5))
    grid = ProductGrid(vector_sample(rows, n_rows, max(SAMPLE_ROWS, CODEWORD_SAMPLE * codewords)), codewords)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch.column("vector")]))
            home, cells = grid.place(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), min_cosine)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "copies", "vector")), pa.array(home, pa.int64()),
                                              pa.array(cells, pa.list_(pa.int64()))], names=["id", "copies", "vector", "home", "cells"])

    schema = f"id long, copies long, vector {rows.schema['vector'].dataType.simpleString()}, home long, cells array<long>"
    placed = materialize(rows.select("id", "copies", "vector").mapInArrow(place, schema), "vector-cells")
    own = F.col("home") == F.col("cell")
    sizes = placed.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count_if(own) / HOME_ROWS).alias("home_blocks"), F.ceil(F.count("*") / VISITOR_ROWS).alias("visitor_blocks"))
    # At most one row per cell of the grid; a cell that is nobody's home has nothing to compare.
    sizes = F.broadcast(materialize(sizes.filter("home_blocks > 0"), "cell-sizes"))

    def block(blocks: str):
        return F.pmod(F.xxhash64("id"), blocks)

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    at_home = placed.withColumn("cell", F.col("home")).join(sizes, "cell").select(
        "cell", block("home_blocks").alias("row_block"), every("visitor_blocks").alias("visitor_block"), "id", "copies", "vector",
        F.filter("cells", lambda c: c < F.col("home")).alias("lower"))
    visitors = placed.withColumn("cell", F.explode("cells")).join(sizes, "cell").select(
        "cell", every("home_blocks").alias("row_block"), block("visitor_blocks").alias("visitor_block"),
        *(F.col(c).alias(c) for c in ("id", "copies", "vector", "home")))  # new columns: both sides come from one table

    def compare(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in "abn"})
        return compare_cell(key[0].as_py(), left, right, min_cosine)

    meet = ["cell", "row_block", "visitor_block"]
    return materialize(at_home.groupBy(*meet).cogroup(visitors.groupBy(*meet)).applyInArrow(compare, "a long, b long, n long"), "vector-links")


def vector_groups(table: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """Per vector: the id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` (whether it is that one).

    Null and zero vectors, and those with null or non-finite components, are
    linked with nothing, and vectors of different lengths not with each other.
    Ids must be unique.  An empty table gives no rows.
    """
    # 128 bits of hash stand for a vector, so that only one of many equal ones is moved.
    rows = usable_vectors(table, id_col, vector_col).withColumn("key", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    first = materialize(rows.groupBy("key").agg(F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies"))
                        .select("key", "first.*", "copies"), "different-vectors")
    members = rows.select(F.col("id").alias(id_col), "key").join(first.select("key", F.col("id").alias("first"), "copies"), "key").drop("key")
    nothing = table.sparkSession.createDataFrame([], "a long, b long, n long")
    found = reduce(DataFrame.union, [vector_links(part, n, min_cosine) for part, n in by_length(first).values() if n > 1], nothing)
    groups = connected_components(found.filter("b is not null")).select(F.col("node").alias("first"), "component")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    linked = members.join(counts, "first", "left").join(groups, "first", "left")
    component = F.coalesce("component", "first", id_col)
    return table.select(id_col).join(linked, id_col, "left").select(
        id_col, (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col(id_col), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
