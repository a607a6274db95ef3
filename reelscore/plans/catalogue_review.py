"""Review of an uploaded catalogue before it is merged: which movies it adds, renames or gives other genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators.snapshots import save_table, tables_dir
from reelscore.plans.holdout import catalogue
from reelscore.plans.ingest import CLEAN_CATALOGUE_SQL, PARSE_MOVIE_LINES_SQL
from reelscore.sources.lines import parse_movie_lines
from reelscore.sources.tables import CATALOGUE_UPDATE, read_table


def latest_lines(parsed: DataFrame) -> DataFrame:
    """One (movie_id, title, genres) per movie of parsed catalogue lines: the line last by file, then line number."""
    return (parsed.groupBy("movie_id").agg(F.max(F.struct("file", "line_no", "title", "genres")).alias("last"))
            .select("movie_id", "last.title", "last.genres"))


def compare_catalogues(held: DataFrame, upload: DataFrame) -> DataFrame:
    """One row per movie of ``upload`` that ``held`` lacks or holds with another title or other genres.

    Both have one row per movie_id.  Text is compared exactly, and null
    genres differ from ''.  Movies that only ``held`` has give no row.
    """
    old = held.select("movie_id", F.col("title").alias("old_title"), F.col("genres").alias("old_genres"), F.lit(True).alias("known"))
    is_new = F.col("known").isNull()
    both = upload.join(old, "movie_id", "left").select(
        "movie_id", is_new.alias("is_new"), (~is_new & ~F.col("title").eqNullSafe(F.col("old_title"))).alias("renamed"),
        (~is_new & ~F.col("genres").eqNullSafe(F.col("old_genres"))).alias("regenred"),
        "old_title", "title", "old_genres", "genres")
    return both.filter("is_new OR renamed OR regenred")


def catalogue_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the uploaded catalogue changes; writes ``changes`` and the ``rejected`` lines, never the catalogue."""
    parsed, rejected = parse_movie_lines(read_table(spark, data_dir, CATALOGUE_UPDATE))
    folder = tables_dir(spark, "catalogue-changes", data_dir, out_dir)
    save_table(rejected, f"{folder}/rejected")
    return save_table(compare_catalogues(catalogue(spark, data_dir), latest_lines(parsed)), f"{folder}/changes")


# Reference SQL (DuckDB dialect) over the views ``movies`` and ``catalogue_update``.
CATALOGUE_CHANGES_SQL = f"""WITH held AS ({CLEAN_CATALOGUE_SQL}),
upload AS (SELECT movie_id, title, genres FROM (
             SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS rn
             FROM ({PARSE_MOVIE_LINES_SQL.replace("movie_lines", "catalogue_update")})) WHERE rn = 1)
SELECT * FROM (
  SELECT u.movie_id, h.movie_id IS NULL AS is_new, h.movie_id IS NOT NULL AND u.title IS DISTINCT FROM h.title AS renamed,
         h.movie_id IS NOT NULL AND u.genres IS DISTINCT FROM h.genres AS regenred,
         h.title AS old_title, u.title, h.genres AS old_genres, u.genres
  FROM upload u LEFT JOIN held h USING (movie_id)) WHERE is_new OR renamed OR regenred"""
