"""Byte-level BPE encoding inside Spark tasks, from a rank file given by path."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

# Words with an optional leading space, contractions, numbers, symbol runs and white space:
# the published split pattern of the byte-level BPE vocabulary.
PRE_TOKEN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_pair_encoder(path: str, added: str | None = None) -> tiktoken.Encoding:
    """The encoder of a rank file, loaded once per Python worker.

    ``added`` is the path of the tokenizer's JSON description, whose added
    tokens (such as the mark between documents) ``encode_all`` then finds in a
    text.  Without it, their strings are encoded as ordinary text.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    special = {}
    if added:
        with open(added, encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)


def encode_all(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text in which the encoder's added tokens count as such."""
    return encoder.encode(text, allowed_special="all", disallowed_special=())
