"""Text lines of the ratings and catalogue members of uploaded zip archives.

Zip decoding has no Spark built-in, so this is the one place where Python
runs on the executors: ``mapInPandas`` opens each archive inside the task
that scanned it, so archives are processed in parallel and never pass
through the driver.  A member is read twice as a stream -- once to check that
it decompresses and decodes as UTF-8, then to cut it into lines -- so memory
stays bounded by the batch size, not the member size, and a member that
fails half-way yields no lines at all.
"""

from __future__ import annotations

import codecs
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task code below travels with the job by value, so executors need only
# pandas, not this package installed or shipped with --py-files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Member file names (the part after the last '/') that carry data, and their kind.
MEMBER_KINDS = {"ratings.dat": "ratings", "movies.dat": "movies"}

EXTRACT_SCHEMA = "path string, member string, kind string, line_no long, line string, problem string"
LINES_PER_BATCH = 50_000
_READ_BYTES = 1 << 20
_READ_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError,
                UnicodeDecodeError, ValueError)


def _check_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    decoder = codecs.getincrementaldecoder("utf-8")("strict")
    with archive.open(info) as stream:
        while chunk := stream.read(_READ_BYTES):
            decoder.decode(chunk)
    decoder.decode(b"", final=True)


def _member_lines(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[int, str]]:
    """Lines cut at line feeds, kept exactly; an empty piece after the final line feed is no line."""
    line_no = 0
    rest = b""
    with archive.open(info) as stream:
        while chunk := stream.read(_READ_BYTES):
            pieces = (rest + chunk).split(b"\n")
            rest = pieces.pop()
            for piece in pieces:
                line_no += 1
                yield line_no, piece.decode("utf-8")
    if rest:
        yield line_no + 1, rest.decode("utf-8")


def _rows(path: str, content: bytes) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = archive.infolist()
    except _READ_ERRORS as err:
        yield (path, None, None, None, None, f"unreadable archive: {type(err).__name__}")
        return
    for info in members:
        kind = MEMBER_KINDS.get(info.filename.rsplit("/", 1)[-1])
        if kind is None or info.is_dir():
            continue
        try:
            _check_member(archive, info)
        except _READ_ERRORS as err:
            yield (path, info.filename, kind, None, None, f"unreadable member: {type(err).__name__}")
            continue
        for line_no, line in _member_lines(archive, info):
            yield (path, info.filename, kind, line_no, line, None)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "member", "kind", "line_no", "line", "problem"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = []
            for row in _rows(path, bytes(content) if content is not None else b""):
                out.append(row)
                if len(out) >= LINES_PER_BATCH:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)


def extract_archives(archives: DataFrame) -> DataFrame:
    """One row per line of every ratings/movies member, plus one row per problem.

    Line rows have ``problem`` null; quarantine rows carry the path, the
    member when known, and the problem.  The result does not depend on how
    archives are spread over tasks.
    """
    return archives.select("path", "content").mapInPandas(_extract, EXTRACT_SCHEMA)


def archive_lines(extracted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extracted rows into (lines, quarantine)."""
    lines = extracted.filter(F.col("problem").isNull()).select("path", "member", "kind", "line_no", "line")
    quarantine = extracted.filter(F.col("problem").isNotNull()).select("path", "member", "problem")
    return lines, quarantine
