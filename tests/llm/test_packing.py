"""Packing: every id lies in one piece, sequences are gapless and short of padding."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelscore.llm.packing import TierPacker, pack_documents
from reelscore.llm.tokens import byte_pair_encoder, vocabulary_path

RANKS = "byte_bpe_50k.tiktoken"


def check_pieces(rows, texts_by_id):
    encoder = byte_pair_encoder(vocabulary_path(RANKS))
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert set(pieces) == set(texts_by_id)
    for doc_id, found in pieces.items():
        found.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found])
        assert [r.start for r in found] == list(np.cumsum([0, *(r.length for r in found)])[:-1])
        assert ids.tolist() == [*encoder.encode_ordinary(texts_by_id[doc_id] or ""), 1]
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == list(np.cumsum([0, *(r.length for r in found)])[:-1])
        assert sum(r.length for r in found) <= found[0].tier <= 2048
    return sequences


def test_round_trip_with_odd_texts(spark):
    texts = {1: "", 2: None, 3: "word " * 9000, 4: "a", 5: "naïve 🦉 <|endoftext|>", 6: "a"}
    texts |= {i: f"line {i} " * (i % 700) for i in range(10, 300)}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, ids string")
    sequences = check_pieces(pack_documents(docs.repartition(3), vocabulary_path(RANKS)).collect(), texts)
    short = [s for s in sequences.values() if sum(r.length for r in s) < s[0].tier]
    assert len(short) <= 3  # one per partition


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(7, "same text"), (7, "same text"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_documents(docs, vocabulary_path(RANKS)).collect()
    assert sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if r.start == 0)
    assert pack_documents(docs.limit(0), vocabulary_path(RANKS)).count() == 0


@pytest.mark.parametrize("pool", [2, 50])
def test_only_the_last_sequence_has_a_gap(pool):
    packer, random = TierPacker((4, 8, 16), pool), np.random.default_rng(3)
    made = []
    for doc in range(400):
        made += packer.add(doc, np.arange(random.integers(1, 40)))
    made += packer.pack(last=True)
    gaps = [tier - sum(p[0] for p in sequence) for tier, sequence in made]
    assert all(gap == 0 for gap in gaps[:-1]) and gaps[-1] >= 0


def test_ids_equal_those_of_the_tokenizer(spark):
    texts = ["", "plain words", "ends<|endoftext|>", "<|endoftext|><|endoftext|> twice", "naïve 🦉\r\n\tit's 12,345 <|endof|>", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pack_documents(docs.coalesce(1), vocabulary_path(RANKS), added=vocabulary_path("byte_bpe_50k.json")).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found if r.doc_id == doc_id])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
