"""Token counts that follow edits without encoding a document anew.

A document's pre-tokens are kept in runs of a few hundred characters, the
leaves of a segment tree with sums of characters and tokens.  Runs begin where
a single space stands between two words: the split pattern always starts a
pre-token there, so runs are encoded independently.  An edit re-encodes the
runs that it touches and one on either side, whose borders it might move, and
updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelscore.llm.tokens import byte_pair_encoder

RUN_CHARS = 256
_BORDER = re.compile(r"(?<=\S) (?=\S)")


class CountTree:
    """Segment tree over the runs of one text: sums of characters and tokens below each node."""

    def __init__(self, text: str, encoder) -> None:
        self.encoder, self.encoded = encoder, 0
        starts = [0]
        while found := _BORDER.search(text, starts[-1] + RUN_CHARS):
            starts.append(found.start())
        self.runs = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]
        self.size = 1 << (len(self.runs) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, run in enumerate(self.runs):
            self.chars[self.size + i], self.tokens[self.size + i] = len(run), self._count(run)
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)
        self.encoded = 0

    def _count(self, run: str) -> int:
        self.encoded += len(run)
        return len(self.encoder.encode_ordinary(run))

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _run_at(self, position: int) -> tuple[int, int]:
        """The run that holds a position, and the position within it."""
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.size, position

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replace ``deleted`` characters from ``start`` by ``inserted``; both are cut to the text's end."""
        start = min(max(start, 0), self.chars[1])
        deleted = min(max(deleted, 0), self.chars[1] - start)
        (first, within), (last, _) = self._run_at(start), self._run_at(start + deleted)
        low = next((i for i in range(first - 1, -1, -1) if self.runs[i]), first)
        high = next((i for i in range(last + 1, len(self.runs)) if self.runs[i]), last)
        within += sum(map(len, self.runs[low:first]))
        text = "".join(self.runs[low:high + 1])
        self.runs[low:high + 1] = [text[:within] + inserted + text[within + deleted:]] + [""] * (high - low)
        touched = set()
        for i in range(low, high + 1):
            self.chars[self.size + i] = len(self.runs[i])
            self.tokens[self.size + i] = self._count(self.runs[i]) if i == low else 0
            touched.add((self.size + i) // 2)
        while touched := {n for n in touched if n}:
            for node in touched:
                self._add_up(node)
            touched = {n // 2 for n in touched}


def count_after_edits(docs: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """Token counts of ``text`` before and after its ``edits``, an array of (start, deleted, inserted) in order.

    Also returns how many characters the edits had encoded.  Null texts count
    as empty, null edits as none; repeated rows stay.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(rank_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2), strict=True):
                tree = CountTree(text.as_py() or "", encoder)
                before = tree.tokens[1]
                for edit in edits.as_py() or []:
                    tree.edit(edit["start"] or 0, edit["deleted"] or 0, edit["inserted"] or "")
                rows.append((before, tree.tokens[1], tree.encoded))
            if rows:
                counts = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *counts],
                                                 names=[id_col, "tokens_before", "tokens_after", "encoded_chars"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text", "edits").mapInArrow(
        count, f"`{id_col}` {kind}, tokens_before long, tokens_after long, encoded_chars long")
