"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Merges are done best first.  Each one is skipped with a given probability,
independently for every place in every text, so a word is segmented in varied
ways even within one text.  Whether a merge is skipped follows from a hash of
the text, the seed, the word's place and the merge's number in the word: a text
always gets the same ids for the same seed.  At probability 0 the ids are the
model's usual ones.

The model's own encoder gives the ids without dropout and with them the number
of merges in each word, so only words with a skipped merge are merged here.
Those of many texts are merged together, one merge of every word at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession

from reelscore.llm.tokens import vocabulary_path
from reelscore.sources.tables import read_table

DROPOUT = 0.1
SHORT_WORD = 32  # characters up to which words are merged together
WORDS_AT_ONCE = 4096
TEXTS_AT_ONCE = 250
_ROW_BITS = 6  # a merge is numbered by its piece's place, followed by the row of its left symbol in so many bits
_SPACE = "▁"
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, one for each number (the output step of SplitMix64)."""
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


class DropoutEncoder:
    """Encoder of one model file."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        normal = (i for i in range(size) if not (self.model.is_unknown(i) or self.model.is_control(i) or self.model.is_byte(i)))
        # Pieces in the order in which their merges are done, and the place of each in it.
        in_order = sorted(normal, key=lambda i: (-self.model.get_score(i), i))
        self.ids, self.pieces = np.array(in_order), {names[i]: place for place, i in enumerate(in_order)}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.dropout, self.seed = dropout, seed
        # Per id: its characters (a character in bytes counts at its first one), merges, and whether it begins or is a space.
        self.chars = np.array([len(name) for name in names])
        self.chars[self.bytes] = [not 0x80 <= b < 0xC0 for b in range(256)]
        self.merges = np.maximum(self.chars - 1, 0)
        self.begins = np.array([name.startswith(_SPACE) for name in names])
        self.blank = np.array([not name.strip(_SPACE) for name in names])
        # The piece of each character, and the piece that each pair of pieces makes up.
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, place in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = place
        find = self.pieces.get
        pairs = sorted((left * (len(in_order) + 1) + right, place) for piece, place in self.pieces.items() for cut in range(1, len(piece))
                       if (left := find(piece[:cut])) is not None and (right := find(piece[cut:])) is not None)
        self.pairs, self.joined = np.array([*pairs, (1 << 62, len(in_order))]).T.copy()

    def _skipped(self, keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Whether the merges with these numbers are skipped in the words with these keys."""
        drawn = _scrambled(keys + numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return (drawn >> np.uint64(11)) * 2.0 ** -53 < self.dropout

    def segment(self, word: str, key: np.uint64 | None = None) -> list[int]:
        """Ids of a word; without a key no merge is skipped."""
        # A symbol is a span of the word: ``end`` holds its end at its start (0 once merged away), ``start`` the reverse.
        find, size, count = self.pieces.get, len(word), 0
        # Every merge opens two others at most, so fewer than three a character come up.
        skipped = set() if key is None else set(np.flatnonzero(self._skipped(key, np.arange(3 * size))).tolist())
        end, start = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(found, left, left + 1, left + 2) for left in range(size - 1) if (found := find(word[left:left + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, middle, right = heappop(agenda)
            if end[left] != middle or end[middle] != right:
                continue
            count += 1
            if count - 1 in skipped:
                continue
            end[left], end[middle], start[right] = right, 0, left
            if left and (found := find(word[start[left]:right])) is not None:
                heappush(agenda, (found, start[left], left, right))
            if right < size and (found := find(word[left:end[right]])) is not None:
                heappush(agenda, (found, left, right, end[right]))
        ids, left = [], 0
        while left < size:
            found = find(word[left:end[left]])
            ids += [int(self.ids[found])] if found is not None else [self.bytes[b] for b in word[left].encode("utf-8", "replace")]
            left = end[left]
        return ids

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make up; the number of pieces if there is none."""
        key = left.astype(np.int64) * (len(self.ids) + 1) + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.joined[at], len(self.ids))

    def _segment_together(self, characters: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``segment_all`` gives for words made up of pieces, a column of ``characters`` each, by one merge of every word at a time."""
        size, every = len(characters), np.arange(len(sizes))
        row = np.arange(size + 2)[:, None]
        # One row before and one behind the words has no symbols.
        symbols = np.full((size + 2, len(sizes)), -1, np.int32)
        symbols[1:-1] = np.where(row[:-2] < sizes, self.characters[characters], -1)
        after, before = np.repeat(row + 1, len(sizes), 1), np.repeat(row - 1, len(sizes), 1)
        none, count = len(self.ids) << _ROW_BITS, 0
        merges = np.full(symbols.shape, none, np.int32)
        merges[:-1] = (self._join(symbols[:-1], symbols[1:]) << _ROW_BITS) + row[:-1]
        while (word := every[(best := merges.min(axis=0)) < none]).size:
            best = best[word]
            at = best & (1 << _ROW_BITS) - 1
            merges[at, word] = none
            done = ~self._skipped(keys[word], np.array(count))
            count += 1
            word, at, piece = word[done], at[done], best[done] >> _ROW_BITS
            gone, left = after[at, word], before[at, word]
            right = after[gone, word]
            symbols[at, word], symbols[gone, word], merges[gone, word] = piece, -1, none
            after[at, word], before[right, word] = right, at
            merges[left, word] = (self._join(symbols[left, word], piece) << _ROW_BITS) + left
            merges[at, word] = (self._join(piece, symbols[right, word]) << _ROW_BITS) + at
        kept = symbols.T >= 0
        return self.ids[symbols.T[kept]], kept.sum(axis=1)

    def segment_all(self, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``segment`` for many words, one after the other, and their number per word.

        Words are spans of ``characters``.  Those of like length are merged
        together; long ones and those with characters that are no pieces are merged one by one.
        """
        sizes = ends - starts
        unknown = np.append(0, np.cumsum(self.characters[characters] < 0))
        alone = (sizes > SHORT_WORD) | (unknown[ends] > unknown[starts])
        order = np.lexsort((sizes, alone))
        short = len(order) - int(alone.sum())
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first in range(0, short, WORDS_AT_ONCE):
            some = order[first:min(first + WORDS_AT_ONCE, short)]
            spans = starts[some] + np.arange(sizes[some[-1]])[:, None]
            found = self._segment_together(characters[np.minimum(spans, len(characters) - 1)], sizes[some], keys[some])
            ids.append(found[0])
            counts.append(found[1])
        for n in order[short:].tolist():
            ids.append(np.array(self.segment("".join(map(chr, characters[starts[n]:ends[n]])), keys[n])))
            counts.append(np.array([len(ids[-1])]))
        sorted_ids, sorted_counts = np.concatenate(ids), np.concatenate(counts)
        place = np.argsort(order)  # back to the order of the words
        counts, begin = sorted_counts[place], (np.cumsum(sorted_counts) - sorted_counts)[place]
        return sorted_ids[np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(len(sorted_ids))], counts

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for a null or empty one."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for many texts: their ids one after the other, and where each text's ids start, with the end of the last."""
        # A text's parts between the space marks that it holds itself, and these marks, are parts of their own.
        marked, usual, seeds, numbers, ends = [], [np.zeros(0, np.int64)], [], [], []
        mark = np.array([self.bytes[b] for b in _SPACE.encode()])  # as bytes, so that decoding does not take it for a space
        for text in texts:
            seed = xxhash.xxh64_intdigest((text or "").encode("utf-8", "replace"), self.seed)
            for n, part in enumerate(text.split(_SPACE) if text else ()):
                if n:
                    marked.append("\0")
                    usual.append(mark)
                    numbers.append(2 * n - 1)
                    words = _WORDS.findall(part.replace(" ", _SPACE))  # the model's encoder would put a space before it
                    ids = [i for word in words for i in self.segment(word)]
                else:
                    words = [_SPACE, part.replace(" ", _SPACE)] if part else []
                    ids = self.model.encode(part)
                if words:
                    marked += ["".join(words)]
                    usual.append(np.array(ids))
                    numbers.append(2 * n)
                seeds += [seed] * (len(numbers) - len(seeds))
            ends.append(len(numbers))
        each = np.concatenate(usual)
        bounds = np.cumsum(list(map(len, usual)))  # the first id of every part, and the end
        if not len(each):
            return each, np.zeros(len(texts) + 1, np.int64)

        begins = self.begins[each]
        begins[1:] &= ~self.blank[each[:-1]]
        begins[bounds[:-1]] = True
        first = np.append(np.flatnonzero(begins), len(each))
        chars, merges = (np.append(0, np.cumsum(of[each]))[first] for of in (self.chars, self.merges))
        part = np.searchsorted(bounds, first[:-1], "right") - 1
        within = first[:-1] - bounds[part]
        keys = _scrambled(_scrambled(np.array(seeds, np.uint64) + np.array(numbers, np.uint64))[part] + within.astype(np.uint64))
        counts = np.diff(merges)
        skipped = self._skipped(np.repeat(keys, counts), np.arange(merges[-1]) - np.repeat(merges[:-1], counts))
        changed = np.bincount(np.repeat(np.arange(len(counts)), counts)[skipped], minlength=len(counts)) > 0

        characters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        found, lengths = self.segment_all(characters, chars[:-1][changed], chars[1:][changed], keys[changed])
        replaced = np.repeat(changed, np.diff(first))
        times = np.where(replaced, 0, 1)  # how often each usual id is written; the first one of a changed word makes room for the new ids
        times[first[:-1][changed]] = lengths
        ids = np.repeat(each, times)
        ids[np.repeat(replaced, times)] = found
        return ids, np.append(0, np.cumsum(times))[bounds[[0, *ends]]]


@lru_cache(maxsize=2)
def _encoder(model_file: str, dropout: float, seed: int) -> DropoutEncoder:
    return DropoutEncoder(model_file, dropout, seed)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: the id, its ``ids``, ``n_tokens``, and whether they decode to the very text (``lossless``).

    Null and empty texts have no ids.  Equal texts get equal ids, repeated
    rows stay, other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file, dropout, seed)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(1)[at:at + TEXTS_AT_ONCE].to_pylist()
                ids, bounds = encoder.encode_all(texts)
                same = [encoder.model.decode(ids[start:end].tolist()) == (t or "") for t, start, end in zip(texts, bounds, bounds[1:])]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:at + TEXTS_AT_ONCE], lists, pa.array(np.diff(bounds), pa.int64()),
                                                  pa.array(same, pa.bool_())], names=[id_col, "ids", "n_tokens", "lossless"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>, n_tokens long, lossless boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids with merge dropout."""
    return encode_documents(read_table(spark, data_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))
