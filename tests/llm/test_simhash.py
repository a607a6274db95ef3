"""SimHash: fingerprints and groups against a plain reading over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from reelscore.llm import simhash
from reelscore.llm.components import connected_components
from reelscore.llm.simhash import document_fingerprints, fingerprint, fingerprint_links, simhash_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    """Smallest reachable id, by comparing all pairs of distinct fingerprints."""
    by_print: dict[int, list[int]] = {}
    for i, value in prints.items():
        by_print.setdefault(value, []).append(i)
    values = np.array(list(by_print), np.uint64)
    low = np.array([min(ids) for ids in by_print.values()])
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= bits) for v in values]
    while True:
        new = np.array([low[n].min() for n in near])
        if (new == low).all():
            return {i: int(g) for ids, g in zip(by_print.values(), low, strict=True) for i in ids}
        low = new


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a B", "É One two three FOUR", "x y z " * 30_000])
def test_fingerprint_equals_a_plain_reading(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_of_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)  # so that groups are split
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 40)
    values = {int(c) for c in centres}
    for centre in centres[:8]:
        for _ in range(60):
            centre = int(centre) ^ sum(1 << int(b) for b in set(random.integers(0, 63, random.integers(1, 5))))
            values.add(centre)
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = dict(connected_components(fingerprint_links(rows)).collect())
    expected = plain_groups({v: v for v in values})
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)] + [(5, 5), (None, 3), (7, 6)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(201)} | {(1000 + i, 1000) for i in range(300)}
    assert len(found) == 501
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(spark):
    rows = [(3, None), (2, ""), (9, "same words in both"), (8, "same words in both"), (None, "nobody names this one"), (8, "SAME words\nin both")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash_groups(docs).collect())
    assert found == [(-1, None), (2, 2), (3, 2), (8, 8), (8, 8), (9, 8)]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_registered_job_equals_all_pairs(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    rows = document_fingerprints(spark, f"{data_root}/odd").collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(rows) == len(texts)
