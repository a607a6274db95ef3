"""Load-side jobs: validate, clean, enrich, parse uploads, open archives, merge batches, export.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame.
Jobs that keep tables write those named in their docstring to ``out_dir`` or,
without one, to a folder of the shared work folder, and return the rows as
read back.  Each run adds a snapshot version (see
``reelscore.operators.snapshots``), so a rerun replaces what a reader sees
and never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.columns import RATING_SCALE, rating_text
from reelscore.operators import cleaning
from reelscore.operators.materialize import materialize
from reelscore.operators.snapshots import read_current, save_table, tables_dir
from reelscore.sources import archives as zips
from reelscore.sources import lines as text
from reelscore.sources.tables import ARCHIVES, MOVIE_LINES, MOVIES, RATING_LINES, RATINGS, read_table
from reelscore.plans.holdout import catalogue, valid_ratings


def _save(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    return {name: save_table(df, f"{folder}/{name}") for name, df in tables.items()}


def validate_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings a model can use (rating on the half-star scale); writes ``valid`` and ``quarantine``."""
    valid, quarantine = cleaning.validate_ratings(read_table(spark, data_dir, RATINGS))
    return _save({"valid": valid, "quarantine": quarantine}, tables_dir(spark, "validate-ratings", data_dir, out_dir))["valid"]


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one title and genre list per movie id."""
    return catalogue(spark, data_dir)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its movie's title and genres (null for unknown movies)."""
    return cleaning.enrich_ratings(valid_ratings(spark, data_dir), catalogue(spark, data_dir))


def dedupe_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct valid rating row; writes ``ratings_deduped``."""
    out = cleaning.dedupe_ratings(valid_ratings(spark, data_dir))
    return save_table(out, f"{tables_dir(spark, 'dedupe-ratings', data_dir, out_dir)}/ratings_deduped")


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie): the newest ts wins, then the higher rating."""
    return cleaning.latest_ratings(valid_ratings(spark, data_dir))


def parse_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the uploaded rating lines; writes ``ratings`` and the ``rejected`` quarantine."""
    parsed, rejected = text.parse_rating_lines(read_table(spark, data_dir, RATING_LINES))
    return _save({"ratings": parsed, "rejected": rejected}, tables_dir(spark, "rating-lines", data_dir, out_dir))["ratings"]


def parse_movie_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the uploaded catalogue lines; writes ``movies`` and the ``rejected`` quarantine."""
    parsed, rejected = text.parse_movie_lines(read_table(spark, data_dir, MOVIE_LINES))
    return _save({"movies": parsed, "rejected": rejected}, tables_dir(spark, "movie-lines", data_dir, out_dir))["movies"]


def archive_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of every ratings/movies member of every archive; writes ``lines`` and ``quarantine``."""
    extracted = materialize(zips.extract_archives(read_table(spark, data_dir, ARCHIVES)), "extracted")
    lines, quarantine = zips.archive_lines(extracted)
    return _save({"lines": lines, "quarantine": quarantine}, tables_dir(spark, "archive-lines", data_dir, out_dir))["lines"]


def ingest_archive_table(archives: DataFrame, out_dir: str | None = None, name: str = "ingest") -> dict[str, DataFrame]:
    """Open, extract and parse a table of archives (path, content).

    Returns ``report`` (one row per archive), ``ratings`` and ``movies``
    (parsed rows with path, member and line_no), ``rejected`` lines and
    ``unreadable`` archives and members; all but the report are kept in
    ``out_dir`` if it is given.  The extraction runs once and is
    materialized, since all five outputs read it.
    """
    extracted = materialize(zips.extract_archives(archives), f"{name}-extracted")
    lines, quarantine = zips.archive_lines(extracted)
    keys = ("path", "member", "line_no")
    ratings, bad_ratings = text.parse_rating_lines(lines.filter(F.col("kind") == "ratings"), keys)
    movies, bad_movies = text.parse_movie_lines(lines.filter(F.col("kind") == "movies"), keys)
    out = {"ratings": ratings, "movies": movies, "rejected": bad_ratings.unionByName(bad_movies), "unreadable": quarantine}
    if out_dir:
        out = _save(out, out_dir.rstrip("/"))
    ratings, movies, rejected, quarantine = out.values()
    tallies = (ratings.select("path", F.lit(1).alias("r"), F.lit(0).alias("m"), F.lit(0).alias("x"))
               .unionByName(movies.select("path", F.lit(0).alias("r"), F.lit(1).alias("m"), F.lit(0).alias("x")))
               .unionByName(rejected.select("path", F.lit(0).alias("r"), F.lit(0).alias("m"), F.lit(1).alias("x")))
               .groupBy("path").agg(F.sum("r").alias("rating_rows"), F.sum("m").alias("movie_rows"),
                                    F.sum("x").alias("rejected_lines")))
    broken = (quarantine.filter(F.col("member").isNull()).select("path").distinct()
              .withColumn("broken", F.lit(True)))
    report = (archives.select("path").join(broken, "path", "left").join(tallies, "path", "left")
              .select("path",
                      F.when(F.col("broken"), "unreadable").otherwise("ok").alias("status"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("rating_rows", "movie_rows", "rejected_lines")]))
    return {"report": report} | out


def ingest_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole upload job over the archives table: keeps its tables and returns the per-archive report."""
    folder = tables_dir(spark, "ingest-archives", data_dir, out_dir)
    return ingest_archive_table(read_table(spark, data_dir, ARCHIVES), folder)["report"]


def export_lines(valid: DataFrame) -> DataFrame:
    """Headerless ``user::movie::rating::ts`` lines of rows with a ts; whole ratings without decimals."""
    return valid.filter(F.col("ts").isNotNull()).select(
        F.concat_ws("::", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                    rating_text("rating"), F.col("ts").cast("string")).alias("line"))


def export_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The valid ratings as text lines that parse back to the same rows; written as text files."""
    folder = tables_dir(spark, "export", data_dir, out_dir)
    return save_table(export_lines(valid_ratings(spark, data_dir)), f"{folder}/rating_lines", fmt="text")


def merge_ratings(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the current-rating ``target`` keyed by (user_id, movie_id).

    The newest ts wins (null oldest); on an equal ts the batch wins; within
    one side the higher rating wins.  One aggregation over the union, so a
    hot pair is combined map-side.
    """
    both = (target.select("user_id", "movie_id", "rating", "ts", F.lit(0).alias("side"))
            .unionByName(batch.select("user_id", "movie_id", "rating", "ts", F.lit(1).alias("side"))))
    best = F.max(F.struct(F.col("ts").isNotNull().alias("has_ts"), "ts", "side", "rating"))
    return (both.groupBy("user_id", "movie_id").agg(best.alias("k"))
            .select("user_id", "movie_id", F.col("k.rating").alias("rating"), F.col("k.ts").alias("ts"),
                    F.when(F.col("k.side") == 1, "batch").otherwise("table").alias("source")))


def merge_rating_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current ratings upserted with the uploaded rating lines; writes ``current_ratings``.

    The current table is the newest row per pair of the valid log.  Taking
    that newest row is the same maximum the merge takes, and a maximum can be
    taken in any grouping, so the log is merged directly: one shuffle of the
    ratings instead of two.
    """
    target = valid_ratings(spark, data_dir)
    parsed, _ = text.parse_rating_lines(read_table(spark, data_dir, RATING_LINES))
    merged = merge_ratings(target, parsed.filter(F.col("rating").isin(*RATING_SCALE)))
    return save_table(merged, f"{tables_dir(spark, 'merge-ratings', data_dir, out_dir)}/current_ratings")


def upsert_ratings(table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a further batch of valid ratings into a saved ``current_ratings`` table and return the new version."""
    return save_table(merge_ratings(read_current(batch.sparkSession, table_dir), batch), table_dir)


def merge_catalogue(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert parsed catalogue lines into a one-row-per-id catalogue; the upload replaces the row.

    Within the batch the line with the largest (file, line_no) wins.
    """
    both = (target.select("movie_id", F.struct(F.lit(0).alias("side"), F.lit(None).cast("string").alias("file"),
                                               F.lit(None).cast("long").alias("line_no"), "title", "genres").alias("v"))
            .unionByName(batch.select("movie_id", F.struct(F.lit(1).alias("side"), "file", "line_no",
                                                           "title", "genres").alias("v"))))
    return (both.groupBy("movie_id").agg(F.max("v").alias("k"))
            .select("movie_id", F.col("k.title").alias("title"), F.col("k.genres").alias("genres"),
                    F.when(F.col("k.side") == 1, "batch").otherwise("table").alias("source")))


def merge_catalogue_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned catalogue upserted with the uploaded catalogue lines; writes ``catalogue``."""
    parsed, _ = text.parse_movie_lines(read_table(spark, data_dir, MOVIE_LINES))
    merged = merge_catalogue(cleaning.clean_catalogue(read_table(spark, data_dir, MOVIES)), parsed)
    return save_table(merged, f"{tables_dir(spark, 'merge-catalogue', data_dir, out_dir)}/catalogue")


def upsert_catalogue(table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a further batch of parsed catalogue lines into a saved ``catalogue`` table and return the new version."""
    return save_table(merge_catalogue(read_current(batch.sparkSession, table_dir), batch), table_dir)


# Reference SQL (DuckDB dialect) over views named after the tables.
_VALID_SQL = ("SELECT user_id, movie_id, rating, ts FROM ratings "
              "WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)")
_CATALOGUE_SQL = """SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id ORDER BY title, genres IS NULL, genres) AS rn
    FROM movies) WHERE rn = 1"""
# Rating lines: drop one BOM, one trailing CR, then outer blanks; then exactly four fields.
_PARSED_RATING_LINES_SQL = """SELECT file, line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
FROM (SELECT file, line_no, c, string_split(c, '::') AS f FROM (
        SELECT file, line_no, regexp_replace(regexp_replace(regexp_replace(line, '^﻿', ''), '\\r$', ''),
                                             '^[ \\t]+|[ \\t]+$', '', 'g') AS c
        FROM rating_lines))
WHERE regexp_full_match(c, '[0-9]+::[0-9]+::[0-9]+(\\.[0-9]+)?::[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL"""
# Catalogue lines: drop one trailing CR, split at the first two '::' only.
_PARSED_MOVIE_LINES_SQL = """SELECT file, line_no, TRY_CAST(f1 AS BIGINT) AS movie_id, f2 AS title, f3 AS genres FROM (
  SELECT file, line_no,
         CASE WHEN p1 = 0 THEN body ELSE body[1:p1 - 1] END AS f1,
         CASE WHEN p1 = 0 THEN '' WHEN p2 = 0 THEN rest ELSE rest[1:p2 - 1] END AS f2,
         CASE WHEN p1 = 0 OR p2 = 0 THEN '' ELSE rest[p2 + 2:] END AS f3
  FROM (SELECT *, CASE WHEN p1 = 0 THEN '' ELSE body[p1 + 2:] END AS rest,
               CASE WHEN p1 = 0 THEN 0 ELSE strpos(body[p1 + 2:], '::') END AS p2
        FROM (SELECT file, line_no, body, strpos(body, '::') AS p1
              FROM (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS body FROM movie_lines))))
WHERE regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL"""

VALIDATE_RATINGS_SQL = _VALID_SQL
CLEAN_CATALOGUE_SQL = _CATALOGUE_SQL
ENRICH_RATINGS_SQL = f"""WITH valid AS ({_VALID_SQL}), catalogue AS ({_CATALOGUE_SQL})
SELECT v.user_id, v.movie_id, v.rating, v.ts, c.title, c.genres FROM valid v LEFT JOIN catalogue c USING (movie_id)"""
DEDUPE_RATINGS_SQL = f"SELECT DISTINCT user_id, movie_id, rating, ts FROM ({_VALID_SQL})"
LATEST_RATINGS_SQL = f"""SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM ({_VALID_SQL})) WHERE rn = 1"""
PARSE_RATING_LINES_SQL = _PARSED_RATING_LINES_SQL
PARSE_MOVIE_LINES_SQL = _PARSED_MOVIE_LINES_SQL
EXPORT_RATING_LINES_SQL = f"""SELECT CAST(user_id AS VARCHAR) || '::' || CAST(movie_id AS VARCHAR) || '::'
       || CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE printf('%.1f', rating) END
       || '::' || CAST(ts AS VARCHAR) AS line
FROM ({_VALID_SQL}) WHERE ts IS NOT NULL"""
MERGE_RATING_BATCH_SQL = f"""WITH target AS ({LATEST_RATINGS_SQL}),
batch AS (SELECT user_id, movie_id, rating, ts FROM ({_PARSED_RATING_LINES_SQL})
          WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
both_sides AS (SELECT *, 0 AS side FROM target UNION ALL SELECT *, 1 AS side FROM batch)
SELECT user_id, movie_id, rating, ts, CASE WHEN side = 1 THEN 'batch' ELSE 'table' END AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, side DESC, rating DESC) AS rn
  FROM both_sides) WHERE rn = 1"""
MERGE_CATALOGUE_BATCH_SQL = f"""WITH target AS ({_CATALOGUE_SQL}),
batch AS (SELECT movie_id, title, genres FROM (
            SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS rn
            FROM ({_PARSED_MOVIE_LINES_SQL})) WHERE rn = 1)
SELECT movie_id, title, genres, 'batch' AS source FROM batch
UNION ALL
SELECT movie_id, title, genres, 'table' FROM target WHERE movie_id NOT IN (SELECT movie_id FROM batch)"""
