"""Phrase mining against plain SQL, and the trie's counts against a plain count however often it bursts and spills."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from conftest import normalized
from reelscore.llm import collocations
from reelscore.llm.collocations import DOCUMENT_COLLOCATIONS_SQL, PhraseTrie, text_chunks


def plain_counts(texts: list[str]) -> Counter:
    counts = Counter()
    for piece in "\n".join(texts).split("\n"):
        words = piece.split()
        counts.update(" ".join(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    return counts


def add_run(found: Counter, run: tuple) -> None:
    for prefix, n, thirds in zip(*(column.to_pylist() for column in run)):
        found[prefix] += n
        for third in filter(None, thirds.split(" ")):
            word, _, times = third.partition("\t")
            found[f"{prefix} {word}"] += int(times or 1)


def test_bursts_and_spills_keep_every_count(monkeypatch):
    monkeypatch.setattr(collocations, "_BURST", 8)
    monkeypatch.setattr(collocations, "_RUN_ROWS", 7)
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(40)) for _ in range(30)]
    trie, found = PhraseTrie(), Counter()
    for text in texts:
        trie.add(text.encode())
        for run in trie.spill(keep=200):
            add_run(found, run)
    for run in trie.spill(keep=0):
        add_run(found, run)
    assert found == plain_counts(texts) and trie.size == 0 and trie.total == 30 * 40


def test_chunks_keep_phrases_whole():
    text = "Ab cd, ef\tgh! ij; kl.".encode()
    assert b"".join(text_chunks(text, size=4)) == b"ab cd\n ef gh\n ij\n kl\n"


@pytest.mark.parametrize("capacity", [64, 1 << 20])
def test_matches_sql_on_odd_rows(spark, capacity, monkeypatch):
    monkeypatch.setattr(collocations.phrase_counts, "__defaults__", (collocations.MIN_COUNT, capacity))
    rng = random.Random(4)
    words = ["of", "the", "Old", "sea", "É", "éa", "x y", "#1", "a" * 3000]
    texts = [rng.choice([" ", "\t", "  "]).join(rng.choice(words) for _ in range(rng.randrange(60))) + rng.choice(["", ".", "\r\n", "!?"])
             for _ in range(200)]
    rows = [(i, text, rng.choice(["en", "fr", None, "und"])) for i, text in enumerate(texts)]
    rows += [(None, None, "en"), (1, "", None), (2, "New York City! " * 15_000, "en"), *[(3, "same old sea, same old sea", "fr")] * 12]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, text string, lang string, n long, phrase string")
    got = collocations.collocations(docs.repartition(5))
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang").toPandas())
    assert normalized(map(tuple, got.collect())) == normalized(con.execute(DOCUMENT_COLLOCATIONS_SQL).fetchall())
    assert collocations.collocations(docs.limit(0)).isEmpty()


def test_stored_runs_hold_no_random_numbers(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(collocations, "materialize", lambda df, name: stored.setdefault(name, df))
    collocations.phrase_counts(spark.createDataFrame([("same old sea " * 12, "en")], "text string, lang string")).collect()
    assert stored["phrase-runs"].columns == ["lang", "prefix", "n", "thirds"]
    assert 0 <= stored["common-prefixes"].agg({"key": "min"}).first()[0] <= stored["common-prefixes"].agg({"key": "max"}).first()[0] < 1 << 40


def test_all_documents_match_sql(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{data_root}/sf0.001/documents.parquet'")
    got = collocations.document_collocations(spark, f"{data_root}/sf0.001").collect()
    assert normalized(map(tuple, got)) == normalized(con.execute(DOCUMENT_COLLOCATIONS_SQL).fetchall())
