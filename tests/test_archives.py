"""Zip archives: lines of the data members, quarantine of unreadable archives and members."""

from __future__ import annotations

import io
import zipfile

from reelscore.plans.ingest import ingest_archive_table
from reelscore.sources.archives import archive_lines, extract_archives


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    # Made-up uploads: a good archive, one cut off half-way, and one with a member that is not UTF-8.
    good = _zip({"exp/ratings.dat": b"1::2::3::4\n\xef\xbb\xbf5::6::4.5::7\r\nbad line\n", "exp/movies.dat": b"2::T (1999)::Drama",
                 "exp/README.txt": b"hello\n"})
    broken = good[: len(good) // 2]
    latin = _zip({"x/ratings.dat": b"1::2::3::4\n\xe9\n", "x/movies.dat": b"3::U (2000)::Comedy\n"})
    return spark.createDataFrame([("a.zip", good), ("b.zip", broken), ("c.zip", latin)], "path string, content binary")


def test_lines_and_quarantine(spark):
    lines, quarantine = archive_lines(extract_archives(_archives(spark)))
    got = sorted((r["path"], r["member"], r["kind"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("a.zip", "exp/movies.dat", "movies", 1, "2::T (1999)::Drama"),
        ("a.zip", "exp/ratings.dat", "ratings", 1, "1::2::3::4"),
        ("a.zip", "exp/ratings.dat", "ratings", 2, "﻿5::6::4.5::7\r"),
        ("a.zip", "exp/ratings.dat", "ratings", 3, "bad line"),
        ("c.zip", "x/movies.dat", "movies", 1, "3::U (2000)::Comedy"),
    ]
    problems = sorted((r["path"], r["member"]) for r in quarantine.collect())
    assert problems == [("b.zip", None), ("c.zip", "x/ratings.dat")]


def test_ingest_report(spark):
    report = ingest_archive_table(_archives(spark), name="test-ingest")["report"]
    got = sorted(tuple(r) for r in report.collect())
    assert got == [("a.zip", "ok", 2, 1, 1), ("b.zip", "unreadable", 0, 0, 0), ("c.zip", "ok", 0, 1, 0)]


def test_real_archives_do_not_depend_on_task_layout(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/archives.parquet")
    one = sorted(tuple(r) for r in archive_lines(extract_archives(table.coalesce(1)))[0].collect())
    many = sorted(tuple(r) for r in archive_lines(extract_archives(table.repartition(4)))[0].collect())
    assert one == many and len(one) > 0
