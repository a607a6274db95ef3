"""Materializing reused results and ranking rows in a total order.

``materialize`` writes a DataFrame as Parquet under the session's shared work
folder and reads it back.  That cuts the lineage (a later stage never
recomputes the join chain behind it), gives the optimizer real file sizes for
its broadcast decisions, and keeps column pruning and filter pushdown on the
reread, which a serialized RDD checkpoint would lose.

``exact_rank`` numbers rows 1..n in a total order without sending them through
one task: a range-partitioned sort spreads the rows over many tasks, each row
gets its in-partition position, and a tiny table of per-partition counts turns
positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.session import scratch_path

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in its low 33 bits


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the work folder and return the reread table.

    ``partition_by`` names low-cardinality columns to lay the table out by, so
    that later filters on them prune whole folders instead of scanning.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # an empty partitioned table holds no file to infer it from


def exact_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", name: str = "ranked") -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order``; rows equal in ``order`` get distinct ranks.

    Equal rows are told apart by an arbitrary row id, so the order must make
    such rows interchangeable for the result to be well defined.  The sort
    key is unique, so range partitioning splits even a huge group of equal
    rows over many tasks.  The sorted rows are materialized once, so the
    partition counts and the positions come from the same data.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_row_id", F.monotonically_increasing_id())
    ordered = keyed.orderBy(*order, F.col("_row_id")).withColumn("_pos_id", F.monotonically_increasing_id())
    ordered = materialize(ordered.drop("_row_id"), name)
    part = F.shiftright(F.col("_pos_id"), _POSITION_BITS)
    # One row per sorted partition: bounded by the shuffle partition count, not by the data.
    sizes = ordered.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row["_part"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    within = F.col("_pos_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offset_df), "_part")
            .withColumn(rank_col, F.col("_offset") + within + 1)
            .drop("_part", "_offset", "_pos_id"))
