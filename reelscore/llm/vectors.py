"""Embedding rows that can be compared, and bounded samples of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 2048  # vectors that codebooks and codes are learned from, at least, on average over samples


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of rows with an id and a finite vector other than zero."""
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0))


def by_length(rows: DataFrame) -> dict[int, tuple[DataFrame, int]]:
    """The rows of each vector length and their number, as only equally long vectors compare."""
    length = F.size("vector")
    return {r.length: (rows.filter(length == r.length), r["count"])
            for r in rows.groupBy(length.alias("length")).count().orderBy("length").collect()}


def sampled(key: str, size: int, rows: int) -> Column:
    """Whether a row is among about ``size`` of ``rows``, by all 64 bits of its key's hash."""
    return F.xxhash64(key) <= F.lit(size * (1 << 64) // max(size, rows) - (1 << 63) - 1)


def vector_sample(rows: DataFrame, n_rows: int, size: int = SAMPLE_ROWS) -> np.ndarray:
    """About ``size`` of ``n_rows`` vectors, taken by the hash of their id."""
    taken = rows.filter(sampled("id", size, n_rows)).orderBy("id")
    return np.array([r.vector for r in taken.collect()], dtype=float)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    flat = column.combine_chunks().flatten() if len(column) else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(max(len(column), 0), -1 if len(column) else 0)
