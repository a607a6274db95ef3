"""The manifest against a plain recursive tree in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from reelscore.llm.merkle import LEAF_COLUMNS, manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return h(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in LEAF_COLUMNS])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node its (left, right) siblings level by level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            start = i // 16 * 16
            path.append(("".join(level[start:i]), "".join(level[i + 1:start + 16])))
        at, level = [i // 16 for i in at], [h(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], paths


def plain_manifest(rows: list[dict]) -> list[tuple]:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r), r) for r in rows if r["source"] == source), key=lambda r: r[:3])
        trees.append((own, *tree([r[2] for r in own])))
    root, above = tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), upper in zip(trees, above):
        for (_, _, digest, row), path in zip(own, paths):
            node = leaf(row | {"text": row["now_text"]})
            for left, right in path + upper:
                node = h(left, node, right)
            out.append((row["doc_id"], digest, subroot, root, h(*[s for pair in path + upper for s in pair]), node, node == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now_text string, node string, size int"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {"a": 256, "b": 257, None: 3}, {f"s{i}": 1 + i % 3 for i in range(300)} | {"é": 4100}])
def test_manifest_matches_plain_tree(spark, sizes):
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = None if i % 7 == 3 else "" if i % 7 == 4 else f"Text Nü {i % 5}"
            rows.append({"doc_id": i * 3 if i % 50 else 6, "source": source, "lang": None if i % 4 else "en", "n_chars": i,
                         "text": text, "now_text": text.lower() if text and i % 2 else text, "node": "x", "size": 1})
    rows.append({**rows[0], "text": "A" * 100_000, "now_text": None})
    rows.append({**rows[0], "doc_id": None})
    got = manifest(spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(3)).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_manifest(rows)


def test_empty_table_gives_no_row(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
