"""Connected components of a graph given as pairs, with large-star and small-star steps.

Each round hangs every node on the smallest neighbour it knows, first from
the larger side, then from the smaller one (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Links are written to the shared
work folder after every round, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.operators.materialize import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each node ``a`` of (a, b) rows: the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Rows with a null end or equal ends say nothing about others and are
    ignored, repeated rows and either direction count once.  No links give no
    rows.
    """
    links = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = materialize(links.distinct(), "links"), None
    while True:
        # An unchanged sum of row hashes and row count mean that the round moved nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        # Written first: beside a table, a join splits a node that holds a large part of all links.
        low = materialize(_smallest_neighbour(both), "large-star")
        large = both.join(low, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter(F.col("a") != F.col("b")).distinct()
        small = large.join(_smallest_neighbour(large), "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
        links = materialize(small.filter(F.col("a") != F.col("b")).distinct(), "links")
