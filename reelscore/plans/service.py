"""Whole runs of the service: from uploaded archives to a leaderboard, and the nightly refresh.

A run writes its ratings and catalogue as one new version of the service's
data folder, laid out like any input folder, and then runs the ordinary jobs
on it.  Readers of an older version keep a complete and matching pair of tables.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from reelscore.functions.columns import is_valid_rating
from reelscore.operators.cleaning import RATING_COLUMNS, clean_catalogue
from reelscore.operators.snapshots import save_table, tables_dir
from reelscore.plans import ingest
from reelscore.plans.holdout import holdout
from reelscore.plans.models import LEADERBOARD, model_leaderboard, saved_model
from reelscore.plans.recommendations import recommend_movies
from reelscore.sources.lines import parse_movie_lines, parse_rating_lines
from reelscore.sources.tables import ARCHIVES, CATALOGUE_UPDATE, MOVIES, RATING_LINES, RATINGS, read_table, table_path

MOVIE_COLUMNS = ["movie_id", "title", "genres"]


def publish(ratings: DataFrame, movies: DataFrame, folder: str) -> str:
    """Write both tables as a new version of the data folder and return that version's path."""
    version = f"{folder}/data/version={time.time_ns()}"
    ratings.select(RATING_COLUMNS).write.parquet(table_path(version, RATINGS))
    movies.select(MOVIE_COLUMNS).write.parquet(table_path(version, MOVIES))
    return version


def leaderboard_of(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Split, fit and compare on the tables of ``data_dir``; keeps ``train``, ``validation``, ``effects`` and ``leaderboard``.

    Without a validation row no predictor can be judged: the nine errors are null, and no model is saved.
    """
    split = holdout(spark, data_dir)
    save_table(split.train, f"{folder}/train")
    if save_table(split.validation, f"{folder}/validation").isEmpty():
        unjudged = [(step, method, None) for step, method, _ in LEADERBOARD]
        return save_table(spark.createDataFrame(unjudged, "step int, method string, rmse double"), f"{folder}/leaderboard")
    save_table(saved_model(spark, data_dir), f"{folder}/effects")
    return model_leaderboard(spark, data_dir, folder)


def archives_to_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uploaded archives to the leaderboard of the nine predictors, with nothing else as input.

    Keeps the parsed and the rejected lines, the unreadable archives, the
    invalid ratings and everything that ``leaderboard_of`` keeps.
    """
    folder = tables_dir(spark, "archives-to-leaderboard", data_dir, out_dir)
    loaded = ingest.ingest_archive_table(read_table(spark, data_dir, ARCHIVES), folder)
    version = publish(loaded["ratings"], loaded["movies"], folder)
    ingest.validate_ratings(spark, version, f"{folder}/validated")
    return leaderboard_of(spark, version, folder)


def refresh(ratings: DataFrame, movies: DataFrame, rating_lines: DataFrame, movie_lines: DataFrame, folder: str) -> DataFrame:
    """Merge uploaded lines into the ratings and the catalogue, refit the model and renew all recommendations.

    Keeps the merged tables (a new version under ``data``), the rejected lines,
    ``effects`` and ``recommendations``.  Running it again on the merged tables
    with the same uploads changes nothing.
    """
    spark = ratings.sparkSession
    new_ratings, bad_ratings = parse_rating_lines(rating_lines)
    new_movies, bad_movies = parse_movie_lines(movie_lines)
    save_table(bad_ratings.unionByName(bad_movies), f"{folder}/rejected")
    version = publish(ingest.merge_ratings(ratings.filter(is_valid_rating()), new_ratings.filter(is_valid_rating())),
                      ingest.merge_catalogue(clean_catalogue(movies), new_movies), folder)
    save_table(saved_model(spark, version), f"{folder}/effects")
    return save_table(recommend_movies(spark, version), f"{folder}/recommendations")


def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nightly job: ``refresh`` of the folder's tables with its uploaded rating lines and catalogue edition."""
    return refresh(*(read_table(spark, data_dir, t) for t in (RATINGS, MOVIES, RATING_LINES, CATALOGUE_UPDATE)),
                   tables_dir(spark, "nightly-refresh", data_dir, out_dir))


def _nightly_refresh_sql() -> str:
    from reelscore.plans.recommendations import RECOMMEND_MOVIES_SQL
    uploads = ingest.MERGE_CATALOGUE_BATCH_SQL.replace("movie_lines", "catalogue_update")
    merged = f"""WITH merged_ratings AS ({ingest.MERGE_RATING_BATCH_SQL}), merged_movies AS ({uploads}),"""
    plain = RECOMMEND_MOVIES_SQL.replace("FROM ratings", "FROM merged_ratings").replace("FROM movies", "FROM merged_movies")
    return plain.replace("WITH", merged, 1)


# Reference SQL (DuckDB dialect): the recommendations over the merged tables.
NIGHTLY_REFRESH_SQL = _nightly_refresh_sql()
