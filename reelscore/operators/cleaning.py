"""Cleaning the rating log and the catalogue.

All of these are single scans or one shuffle on the natural key, with
map-side partial aggregation, so a hot movie, user or group of repeated rows
is combined inside each task before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.columns import is_valid_rating

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def validate_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed ratings into (valid rows, quarantine with a reason).

    A row is valid when its rating is on the half-star scale 0.5..5.  A null
    ts or a movie missing from the catalogue does not make it invalid.  Both
    outputs keep every input row once, so together they equal the input.
    """
    valid = ratings.filter(is_valid_rating("rating")).select(*RATING_COLUMNS)
    quarantine = (ratings.filter(~is_valid_rating("rating"))
                  .select(*RATING_COLUMNS,
                          F.when(F.col("rating").isNull(), "null rating").otherwise("off scale").alias("reason")))
    return valid, quarantine


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """One (movie_id, title, genres) row per movie id.

    The title is the smallest of the id's titles in code-point order; the
    genres come from a row with that title, preferring the smallest non-null
    value.  One ``min`` over a struct does both in a single aggregation.
    """
    pick = F.min(F.struct(F.col("title"), F.col("genres").isNull().alias("no_genres"), F.col("genres")))
    return (movies.groupBy("movie_id").agg(pick.alias("p"))
            .select("movie_id", F.col("p.title").alias("title"), F.col("p.genres").alias("genres")))


def enrich_ratings(valid: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach title and genres to every valid rating; ratings of unknown movies keep nulls.

    ``catalogue`` must hold one row per movie_id (see ``clean_catalogue``), so
    no rating is multiplied.  The join strategy is left to the optimizer:
    the catalogue is broadcast when its measured size allows, and otherwise
    AQE splits the partitions of hot movies.
    """
    return valid.join(catalogue, "movie_id", "left").select(*RATING_COLUMNS, "title", "genres")


def dedupe_ratings(valid: DataFrame) -> DataFrame:
    """One row per distinct (user_id, movie_id, rating, ts); a null ts equals a null ts."""
    return valid.select(*RATING_COLUMNS).distinct()


def latest_ratings(valid: DataFrame) -> DataFrame:
    """The current rating per (user_id, movie_id): greatest ts (null oldest), then highest rating."""
    newest = F.max(F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts"), F.col("rating")))
    return (valid.groupBy("user_id", "movie_id").agg(newest.alias("k"))
            .select("user_id", "movie_id", F.col("k.rating").alias("rating"), F.col("k.ts").alias("ts")))
