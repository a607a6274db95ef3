"""Text-line parsers against a plain-Python reading of the line formats, and the export round trip."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reelscore.plans.ingest import export_lines
from reelscore.sources.lines import parse_movie_lines, parse_rating_lines

DIGITS = re.compile(r"[0-9]+")
RATING = re.compile(r"[0-9]+(\.[0-9]+)?")


def python_rating_line(line: str):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    line = line.strip(" \t")
    fields = line.split("::")
    if len(fields) != 4:
        return None
    u, m, r, t = fields
    if not (DIGITS.fullmatch(u) and DIGITS.fullmatch(m) and RATING.fullmatch(r) and DIGITS.fullmatch(t)):
        return None
    vals = [int(u), int(m), int(t)]
    if any(v >= 2 ** 63 for v in vals):
        return None
    return int(u), int(m), float(r), int(t)


# Made-up upload lines with the defects the service sees.
ODD_LINES = [
    "1::2::3::4", "﻿1::2::3.5::4", "1::2::3::4\r", " 1::2::3::4 \t", "1::2::3::4\r\r", "1::2::3::4\r ",
    "", "   ", "userId::movieId::rating::timestamp", "1::2::NA::4", "1::2::x::4", "1::2::4,5::4", "1::2::::4",
    "1::2::3", "1::2::3::4::5", "1:2::3::4", "a1::2::3::4", "99999999999999999999::2::3::4", "1::2::.5::4",
    "1::2::5.::4", "﻿﻿1::2::3::4", " ﻿1::2::3::4", "1::2::3::4\n", "١::2::3::4",
    "9223372036854775807::2::3::4", "9223372036854775808::2::3::4", "1::2::12345678901234567890.5::4",
]


def test_rating_lines_match_python(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(ODD_LINES)], "file string, line_no long, line string")
    parsed, rejected = parse_rating_lines(df)
    got = {r["line_no"]: (r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in parsed.collect()}
    expected = {i + 1: python_rating_line(line) for i, line in enumerate(ODD_LINES) if python_rating_line(line)}
    assert got == expected
    assert parsed.count() + rejected.count() == len(ODD_LINES)


def test_rating_lines_of_the_upload_table(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/rating_lines.parquet")
    parsed, rejected = parse_rating_lines(df)
    got = {(r["file"], r["line_no"]): tuple(r)[2:] for r in parsed.collect()}
    expected = {}
    for r in df.collect():
        v = python_rating_line(r["line"])
        if v:
            expected[(r["file"], r["line_no"])] = v
    assert got == expected
    assert parsed.count() + rejected.count() == df.count()


def test_movie_lines_split_at_most_twice(spark):
    lines = ["2::a::b (2000)::C", "4::Short (1991)", "7::\"Quoted\" (1990)::Drama\r", "#8::X (1999)::Drama", "", "9::T::"]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    parsed, rejected = parse_movie_lines(df)
    got = {r["line_no"]: (r["movie_id"], r["title"], r["genres"]) for r in parsed.collect()}
    assert got == {1: (2, "a", "b (2000)::C"), 2: (4, "Short (1991)", ""), 3: (7, "\"Quoted\" (1990)", "Drama"),
                   6: (9, "T", "")}
    assert sorted(r["line_no"] for r in rejected.collect()) == [4, 5]


def test_export_parses_back(spark, data_root):
    from reelscore.plans.holdout import valid_ratings
    valid = valid_ratings(spark, f"{data_root}/sf0.001").filter(F.col("ts").isNotNull())
    lines = export_lines(valid).withColumn("file", F.lit("x")).withColumn("line_no", F.monotonically_increasing_id())
    parsed, rejected = parse_rating_lines(lines)
    assert rejected.count() == 0
    back = parsed.select("user_id", "movie_id", "rating", "ts")
    assert back.exceptAll(valid).count() == 0 and valid.exceptAll(back).count() == 0
    assert set(r["line"] for r in export_lines(valid).limit(50).collect() if r["line"].split("::")[2].endswith(".0")) == set()


def test_export_files_read_back(spark, data_root, tmp_work):
    from reelscore.plans.holdout import valid_ratings
    from reelscore.plans.ingest import export_rating_lines
    from reelscore.operators.snapshots import read_current
    from reelscore.sources.text_files import read_rating_text
    import os
    out = os.path.join(tmp_work, "export")
    data_dir = f"{data_root}/sf0.001"
    export_rating_lines(spark, data_dir, out_dir=out)
    version = sorted(os.listdir(f"{out}/rating_lines"))[-1]
    parsed, rejected = read_rating_text(spark, f"{out}/rating_lines/{version}")
    valid = valid_ratings(spark, data_dir).filter(F.col("ts").isNotNull())
    back = parsed.select("user_id", "movie_id", "rating", "ts")
    assert rejected.count() == 0
    assert back.exceptAll(valid).count() == 0 and valid.exceptAll(back).count() == 0
