"""Merkle manifest of a document table: one root that vouches for every row, and a proof per row.

Each source has a tree over its documents, and a tree over the sources' roots
gives the root of the table.  A tree joins up to 16 neighbours per node.  It is
built in aligned blocks of 256 nodes: a block keeps each of its levels as one
string of hex digests, so the children of a parent are a fixed-width substring
of it, and the siblings of a node are what flanks it there.  The roots of the
blocks are the nodes of the next, 256 times smaller step.  All hashing and
cutting is done by SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.materialize import exact_rank, materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
BLOCK = FANOUT * FANOUT  # two levels a block
_HEX = 64  # digits of a SHA-256 digest


def no_siblings() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: each value as '-' if null, else its length in bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns.values()]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def nodes_at(line: Column, start: Column, count: int = 1) -> Column:
    """``count`` digests of a level string from number ``start`` on, or fewer at its end.

    Level strings are kept as bytes: in text, Spark would count characters from the front for every cut.
    """
    return F.substring(line, start * _HEX + 1, F.lit(count * _HEX)).cast("string")


def _runs(line: Column) -> Column:
    """The next level of a level string: the digests of its runs of 16, again as one string."""
    starts = F.sequence(F.lit(0), F.floor((F.length(line) - 1) / (FANOUT * _HEX)).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(nodes_at(line, i * FANOUT, FANOUT), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, kept: tuple[str, ...]) -> DataFrame:
    """Blocks (tree, block, size, members, line0, line1, top) of nodes (tree, pos, size, node and the ``kept`` columns).

    ``size`` is the number of nodes the whole tree has at this step, which
    decides how many levels remain to be built.  ``members`` holds the
    ``kept`` columns of the block's nodes in their order.
    """
    members = F.sort_array(F.collect_list(F.struct("pos", "node", *kept)))  # at most 256
    lines = (nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(F.first("size").alias("size"), members.alias("m"))
             .withColumn("line0", F.array_join("m.node", "").cast("binary"))
             .withColumn("members", F.transform("m", lambda m: F.struct(*[m[c].alias(c) for c in kept])) if kept else F.lit(None))
             .withColumn("line1", F.when(F.col("size") > 1, _runs(F.col("line0")))).drop("m"))
    top = (F.when(F.col("size") <= 1, F.col("line0").cast("string")).when(F.col("size") <= FANOUT, F.col("line1").cast("string"))
           .otherwise(F.sha2("line1", 256)))
    return lines.withColumn("top", top)


def build_trees(nodes: DataFrame, name: str, kept: tuple[str, ...] = ()) -> list[DataFrame]:
    """All steps of the trees over ``nodes`` (tree, pos from 0, size, node), lowest first; the last has one block a tree."""
    steps = [materialize(_blocks(nodes, kept), f"{name}-0")]
    while (steps[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        tops = steps[-1].select("tree", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
        steps.append(materialize(_blocks(tops, ()), f"{name}-{len(steps)}"))
    return steps


def _flanks(line: Column, start: Column, at: Column) -> Column:
    """What stands left and right of the digest number ``at`` in the run of ``line`` that starts at ``start``."""
    left = F.substring(line, start * _HEX + 1, at * _HEX)
    right = F.substring(line, (start + at + 1) * _HEX + 1, (FANOUT - 1 - at) * _HEX)
    return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))


def siblings(place: Column) -> Column:
    """The siblings of the node at ``place`` of its block, level by level up to the block's top."""
    run = F.floor(place / FANOUT).cast("int")
    lowest = _flanks(F.col("line0"), run * FANOUT, (place % FANOUT).cast("int"))
    above = _flanks(F.col("line1"), F.lit(0), run)
    return F.when(F.col("size") <= 1, no_siblings()).when(F.col("size") <= FANOUT, F.array(lowest)).otherwise(F.array(lowest, above))


def children(blocks: DataFrame, *carried: str) -> DataFrame:
    """The nodes of ``blocks``: tree, number ``pos`` in the tree, digest ``node``, ``path`` of siblings to the root."""
    places = F.explode(F.sequence(F.lit(0), (F.length("line0") / _HEX - 1).cast("int")))
    return blocks.select("*", places.alias("place")).select(
        "tree", (F.col("block") * BLOCK + F.col("place")).alias("pos"), nodes_at(F.col("line0"), F.col("place")).alias("node"),
        F.concat(siblings(F.col("place")), "path").alias("path"), *carried)


def with_paths(steps: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest blocks with the ``path`` of siblings from their top to the root, and the other columns of ``roots``.

    ``roots`` (tree, path, ...) gives what lies above each tree.
    """
    carried = [c for c in roots.columns if c not in ("tree", "path")]
    blocks = steps[-1].join(roots, "tree")
    for lower in reversed(steps[:-1]):
        above = children(blocks, *carried).withColumnRenamed("pos", "block").drop("node")
        blocks = lower.join(above, ["tree", "block"])
    return blocks


def manifest(docs: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its present content still leads to the root.

    ``docs`` holds ``LEAF_COLUMNS`` and, as ``now_<column>``, the present value
    of any of them that may have changed since; other columns are ignored.
    Documents of a source are ordered by doc_id, nulls first, rows with one id
    by their digest; sources by name, the null source first.  Returns doc_id,
    leaf, subroot, root, proof_sha256 (digest of all siblings on the way to
    the root), folded_root (the root that the present content leads to) and
    verified.  Repeated rows are leaves of their own; an empty table gives no row.
    """
    before = {c: F.col(c) for c in LEAF_COLUMNS}
    now = {c: F.col(f"now_{c}" if f"now_{c}" in docs.columns else c) for c in LEAF_COLUMNS}
    same = reduce(lambda a, b: a & b, [before[c].eqNullSafe(now[c]) for c in LEAF_COLUMNS])
    leaves = materialize(docs.select("doc_id", "source", leaf_digest(before).alias("node"),
                                     F.when(~same, leaf_digest(now)).alias("changed")), "manifest-leaves")
    ranked = exact_rank(leaves, [F.col("source"), F.col("doc_id"), F.col("node"), F.col("changed")], name="manifest-order")
    counted = ranked.groupBy("source").agg(F.min("rank").alias("start"), F.count("*").alias("size"))
    sources = materialize(exact_rank(counted, [F.col("source")], "tree", "source-order"), "manifest-sources").withColumnRenamed("source", "_source")
    nodes = ranked.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("pos", F.col("rank") - F.col("start"))

    steps = build_trees(nodes, "manifest-blocks", kept=("doc_id", "changed"))
    subroots = steps[-1].select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(sources.count()).alias("size"), F.col("top").alias("node"))
    upper = build_trees(subroots, "manifest-roots")
    root = F.lit(next((row["top"] for row in upper[-1].select("top").collect()), None))  # one row, or none for an empty table
    tops = children(with_paths(upper, upper[-1].select("tree", no_siblings().alias("path"))))
    blocks = with_paths(steps, materialize(tops.select((F.col("pos") + 1).alias("tree"), "path", F.col("node").alias("subroot")), "manifest-tops"))

    members = F.transform("members", lambda m, at: F.struct(
        m["doc_id"].alias("doc_id"), nodes_at(F.col("line0"), at).alias("leaf"), m["changed"].alias("changed"),
        F.concat(siblings(at), F.col("path")).alias("path")))
    proofs = F.transform(members, lambda m: F.struct(
        m["doc_id"].alias("doc_id"), m["leaf"].alias("leaf"),
        F.sha2(F.array_join(F.transform(m["path"], lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
        F.aggregate(m["path"], F.coalesce(m["changed"], m["leaf"]), lambda node, s: digest(s["left"], node, s["right"])).alias("folded_root")))
    return blocks.select("subroot", F.explode(proofs).alias("p")).select(
        "p.doc_id", "p.leaf", "subroot", root.alias("root"), "p.proof_sha256", "p.folded_root", (F.col("p.folded_root") == root).alias("verified"))
