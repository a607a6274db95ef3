"""Parsing uploaded ``::``-separated text lines into typed rows, with a quarantine.

Both parsers are pure column expressions (regular expressions, ``split`` with
a limit, ``try_cast``), so a line table of any size is parsed in one scan
with no Python on the executors.  Each returns (parsed rows, rejected lines
with a reason); a line lands in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.columns import plain_long

# A whole rating line: an optional leading byte-order mark, outer spaces and tabs, four
# '::' fields (ids and ts plain digits, rating digits[.digits]) and an optional final CR.
# Matching it equals cleaning the line (drop one BOM, one trailing CR, then outer blanks)
# and then requiring exactly that four-field shape.
RATING_LINE = "\\A\ufeff?[ \t]*[0-9]+::[0-9]+::[0-9]+(?:\\.[0-9]+)?::[0-9]+[ \t]*\r?\\z"
# What cleaning strips from a line that matches RATING_LINE.
RATING_LINE_EDGES = "\\A\ufeff?[ \t]*|[ \t]*\r?\\z"


def clean_rating_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return, then outer spaces and tabs."""
    no_bom = F.regexp_replace(line, "\\A\ufeff", "")
    no_cr = F.regexp_replace(no_bom, "\r\\z", "")
    return F.regexp_replace(no_cr, r"\A[ \t]+|[ \t]+\z", "")


def parse_rating_lines(lines: DataFrame, keys: tuple[str, ...] = ("file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(file, line_no, user_id, movie_id, rating, ts) rows, and rejected (file, line_no, line, reason).

    A line parses when, cleaned, it is exactly four '::' fields; fields 1, 2
    and 4 are digit strings fitting a signed 64-bit integer and field 3 is
    digits with an optional decimal part.  The rating's range is not checked.
    One pattern test decides the shape, and only lines holding a digit run
    of 19 or more characters need the casts to decide whether ids fit; the
    reason of a rejected line is worked out on rejects only.
    """
    line = F.col("line")
    shaped = line.rlike(RATING_LINE)
    fields = F.split(F.regexp_replace(line, RATING_LINE_EDGES, ""), "::", 4)
    user_id, movie_id = fields[0].try_cast("bigint"), fields[1].try_cast("bigint")
    rating, ts = fields[2].try_cast("double"), fields[3].try_cast("bigint")
    # Shorter digit runs always fit 64 bits; only lines with a long run pay for the casts in the test.
    fits = F.when(~line.rlike("[0-9]{19}"), F.lit(True)).otherwise(
        user_id.isNotNull() & movie_id.isNotNull() & ts.isNotNull())
    ok = F.coalesce(shaped & fits, F.lit(False))
    parsed = lines.filter(ok).select(*keys, user_id.alias("user_id"), movie_id.alias("movie_id"),
                                     rating.alias("rating"), ts.alias("ts"))
    cleaned = clean_rating_line(line)
    reason = (F.when(cleaned == "", "blank")
              .when(F.size(F.split(cleaned, "::", -1)) != 4, "field count")
              .when(~F.coalesce(shaped, F.lit(False)), "bad field")
              .otherwise("number out of range"))
    rejected = lines.filter(~ok).select(*keys, "line", reason.alias("reason"))
    return parsed, rejected


def parse_movie_lines(lines: DataFrame, keys: tuple[str, ...] = ("file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """(file, line_no, movie_id, title, genres) rows, and rejected (file, line_no, line, reason).

    One trailing carriage return is dropped and nothing else is trimmed.  The
    line is split at its first two '::' only, so the genres field keeps any
    further separators; missing fields are ''.  Lines whose first field is not
    a plain 64-bit decimal id are rejected.
    """
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    parts = F.split(body, "::", 3)
    staged = lines.select(
        *keys, "line",
        plain_long(F.coalesce(F.get(parts, 0), F.lit(""))).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )
    parsed = staged.filter(F.col("movie_id").isNotNull()).select(*keys, "movie_id", "title", "genres")
    reason = F.when(body == "", "blank").otherwise("no numeric movie id")
    rejected = staged.filter(F.col("movie_id").isNull()).select(*keys, "line", reason.alias("reason"))
    return parsed, rejected
