"""Hierarchical packing of documents into training sequences of several lengths.

Each document's token ids, closed by an end id, are cut into whole windows of
the longest context; what remains goes to the shortest tier that holds it.
Every tier's remainders become sequences of exactly that tier's length: the
gap behind a remainder is filled with the longest remainders of shorter tiers
that fit, and the last few tokens with a piece cut from another one.  Only the
last sequence of a Spark partition can stay short and need padding.

Packing happens where the documents are read: nothing is shuffled, a task
holds a bounded pool of remainders, and a retried task gives the same
sequences again.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from reelscore.llm.tokens import byte_pair_encoder, encode_all, vocabulary_path
from reelscore.sources.tables import read_table

TIERS = (256, 512, 1024, 2048)
STEP_SEQUENCES = 8  # sequences of the longest tier that make up one training step
POOL = 1024  # remainders that a task gathers before it packs them
_PARTITION_BITS = 33

Piece = tuple[int, object, int, int, np.ndarray]  # length, document id, start, tokens of the document, ids


def _length(piece: Piece) -> int:
    return piece[0]


class TierPacker:
    """Packs the documents of one partition; yields (tier length, pieces) for each sequence."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, pool: int = POOL) -> None:
        self.tiers, self.pool = tiers, pool
        self.waiting: list[list[Piece]] = [[] for _ in tiers]  # by tier, each sorted by length

    def _route(self, piece: Piece) -> None:
        tier = self.waiting[bisect_left(self.tiers, piece[0])]
        tier.insert(bisect_right(tier, piece[0], key=_length), piece)

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple[int, list[Piece]]]:
        total, context = len(ids), self.tiers[-1]
        whole = total - total % context
        for start in range(0, whole, context):
            yield context, [(context, doc_id, start, total, ids[start:start + context])]
        if whole < total:
            self._route((total - whole, doc_id, whole, total, ids[whole:].copy()))
            if sum(map(len, self.waiting)) >= self.pool:
                yield from self.pack()

    def pack(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Build sequences from the long tiers down until fewer remainders are left than fill one.

        With ``last`` those too become a sequence, the only one with a gap.
        """
        for rank in reversed(range(len(self.tiers))):
            while self.waiting[rank]:
                sequence = [self.waiting[rank].pop()]
                gap = self.tiers[rank] - sequence[0][0]
                for shorter in reversed(self.waiting[:rank]):
                    while gap and (fitting := bisect_right(shorter, gap, key=_length)):
                        sequence.append(shorter.pop(fitting - 1))
                        gap -= sequence[-1][0]
                while gap and (source := next((tier for tier in self.waiting[:rank + 1] if tier), None)):
                    length, doc_id, start, total, ids = source.pop()
                    taken = min(gap, length)
                    sequence.append((taken, doc_id, start, total, ids[:taken]))
                    gap -= taken
                    if taken < length:
                        self._route((length - taken, doc_id, start + taken, total, ids[taken:]))
                if gap and not last:
                    for piece in sequence:
                        self._route(piece)
                    return
                yield self.tiers[rank] if not gap else self.tiers[-1], sequence


def pack_documents(docs: DataFrame, rank_file: str, tiers: tuple[int, ...] = TIERS, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", added: str | None = None) -> DataFrame:
    """Pack every document; one row per piece, with its ids.

    ``added`` is the tokenizer's JSON description, if strings of its added
    tokens in a text are to become those tokens; see ``byte_pair_encoder``.

    Columns: the document id, ``start`` and ``length`` of the piece in the
    document's ids, ``ids`` (little-endian unsigned 32-bit, the layout that
    training loaders map), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``tier`` (the length to pad the sequence to) and ``step_group``.
    A step group holds sequences of one tier with as many tokens as
    ``STEP_SEQUENCES`` of the longest, so that steps cost alike.

    A null or empty text is a document of the end id alone.  Repeated rows and
    rows without an id are packed like any other.  Other columns are ignored.
    An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    schema = StructType([
        StructField(id_col, id_type), StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType()),
        StructField("tier", IntegerType()), StructField("step_group", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_pair_encoder(rank_file, added), TierPacker(tiers)
        first = TaskContext.get().partitionId() << _PARTITION_BITS
        made, by_tier, rows, held, arrow_id = 0, dict.fromkeys(tiers, 0), [], 0, pa.int64()

        def place(sequences: Iterator[tuple[int, list[Piece]]]) -> None:
            nonlocal made, held
            for tier, sequence in sequences:
                group = by_tier[tier] * tier // (STEP_SEQUENCES * tiers[-1]) * len(tiers) + tiers.index(tier)
                offset = 0
                for length, doc_id, start, total, ids in sequence:
                    rows.append((doc_id, start, length, ids.astype("<u4").tobytes(), total, first + made, offset,
                                 tier, first + group))
                    offset += length
                made += 1
                held += offset
                by_tier[tier] += 1

        def batch() -> pa.RecordBatch:
            nonlocal held
            columns = list(zip(*rows, strict=True))
            types = [arrow_id, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64()]
            rows.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=schema.names)

        for read in batches:
            arrow_id = read.schema.field(0).type
            for doc_id, text in zip(read.column(0), read.column(1), strict=True):
                ids = encode_all(encoder, text.as_py() or "")
                ids.append(end_id)
                place(packer.add(doc_id.as_py(), np.array(ids, dtype=np.uint32)))
                if held > 1 << 20:
                    yield batch()
        place(packer.pack(last=True))
        if rows:
            yield batch()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"),
                            added=vocabulary_path("byte_bpe_50k.json"))
    return packing_digest(pieces)


def packing_digest(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids instead of the ids themselves."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "tier", "step_group")
