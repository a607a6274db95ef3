"""Merge dropout against the model's own encoder and decoder; edited token counts against encoding anew."""

from __future__ import annotations

import random

import numpy as np

from reelscore.llm.merge_dropout import DropoutEncoder, encode_documents
from reelscore.llm.token_counts import CountTree, count_after_edits
from reelscore.llm.tokens import byte_pair_encoder, vocabulary_path

TEXTS = [None, "", " ", "Hello  world\n\tx ", "a   b    c", "naïve 🦉 ▁ mark", "internationalisation of segmentation " * 40, "x" * 5000]


def test_without_dropout_ids_are_the_models():
    encoder = DropoutEncoder(vocabulary_path("piece_bpe_32k.model"), dropout=0)
    for text in TEXTS:
        if text and "▁" not in text:
            assert encoder.encode(text) == encoder.model.encode(text)


def test_dropout_varies_and_decodes(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = vocabulary_path("piece_bpe_32k.model")
    rows = [encode_documents(docs, model, 0.3, seed).orderBy("doc_id").collect() for seed in (0, 0, 1)]
    assert all(r.lossless for r in rows[0]) and rows[0] == rows[1] and rows[0] != rows[2]
    assert encode_documents(docs.limit(0), model).count() == 0


def test_every_place_has_its_own_dropout():
    encoder = DropoutEncoder(vocabulary_path("piece_bpe_32k.model"))
    texts = ["segmentation " * 2000 + str(n) for n in range(2)]
    cuts = []
    for text in texts:
        pieces = " ".join(encoder.model.id_to_piece(i) for i in encoder.encode(text))
        cuts.append([word.strip() for word in pieces.split("▁") if word.strip()][:2000])
    usual = max(set(cuts[0]), key=cuts[0].count)
    assert len(set(cuts[0])) > 20 and cuts[0] != cuts[1]
    # The usual pieces take several merges, each done nine times in ten.
    assert 0.3 < cuts[0].count(usual) / 2000 < 0.9


def test_texts_encoded_together_equal_each_alone():
    encoder = DropoutEncoder(vocabulary_path("piece_bpe_32k.model"), dropout=0.3, seed=4)
    texts = [*TEXTS, *(f"segmentation of word {n} \u0e01\u0e02 {'long' * n}" for n in range(40))]
    ids, bounds = encoder.encode_all(texts)
    each = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert each == [encoder.encode(text) for text in texts]
    assert [encoder.model.decode(i) for i in each] == [text or "" for text in texts]


def test_words_merged_together_equal_each_alone():
    encoder = DropoutEncoder(vocabulary_path("piece_bpe_32k.model"), dropout=0.3)
    words = ["▁segmentation", "▁a", "▁internationalisation", "▁🦉s", "x" * 50, "▁the"] * 30
    characters = np.array([ord(c) for word in words for c in word], np.uint32)
    ends, keys = np.cumsum([len(word) for word in words]), np.arange(len(words), dtype=np.uint64)
    ids, counts = encoder.segment_all(characters, ends - [len(word) for word in words], ends, keys)
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [encoder.segment(word, key) for word, key in zip(words, keys)]
    assert len({tuple(part) for part in found[::6]}) > 5


def test_edits_equal_encoding_anew(spark):
    encoder, chance = byte_pair_encoder(vocabulary_path("byte_bpe_50k.tiktoken")), random.Random(3)
    parts = ["word", " ", "  ", "\n", " don't", "12", "!", " é", "long" * 30]
    for _ in range(60):
        text = "".join(chance.choices(parts, k=chance.choice([0, 3, 900])))
        tree = CountTree(text, encoder)
        for _ in range(12):
            start, deleted = chance.randint(0, len(text)), chance.choice([0, 1, 5, 900])
            inserted = "".join(chance.choices(parts, k=chance.choice([0, 1, 4])))
            text = text[:start] + inserted + text[start + deleted:]
            tree.edit(start, deleted, inserted)
            assert "".join(tree.runs) == text and tree.tokens[1] == len(encoder.encode_ordinary(text))
    docs = spark.createDataFrame([(1, None, None), (2, "a b", [(0, 1, "c d")])],
                                 "doc_id long, text string, edits array<struct<start:int,deleted:int,inserted:string>>")
    found = count_after_edits(docs, vocabulary_path("byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    assert [(r.tokens_before, r.tokens_after) for r in found] == [(0, 0), (2, 3)]
