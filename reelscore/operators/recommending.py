"""Top lists per user, taken from one ranked movie list that all users share.

The offset model adds up: for one user every prediction is the user's own part
plus a part that depends on the movie alone.  So all users rank the movies
alike, and a user's list is the first places of the shared list that they have
not rated.  No user-by-movie table is built: the places a user has rated cut
the shared list into stretches, and the first stretches hold the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.operators.effects import with_model_keys
from reelscore.operators.materialize import exact_rank, materialize

LIST_LENGTH = 10


def rank_movies(movies: DataFrame, order: list[Column], name: str = "ranked-movies") -> DataFrame:
    """``movies`` with their ``place`` (1, 2, ...) in ``order``; written once, as several steps read it."""
    return materialize(exact_rank(movies, order, rank_col="place", name=name), f"{name}-places")


def first_unrated(ranked: DataFrame, rated: DataFrame, users: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """(user_id, pos, place): the first ``count`` places of ``ranked`` that each of ``users`` has not rated.

    ``rated`` holds (user_id, movie_id) of these users, repeats allowed.  Users with fewer
    unrated movies get them all; rated movies missing from ``ranked`` do not
    matter.  Every user also gets a mark behind the last place, so that each
    stretch of unrated places ends at a mark.
    """
    end = (ranked.agg(F.max("place")).first()[0] or 0) + 1
    marks = (rated.join(ranked.select("movie_id", "place"), "movie_id").select("user_id", "place")
             .unionByName(users.select("user_id", F.lit(end).cast("long").alias("place"))).distinct())
    by_user = Window.partitionBy("user_id").orderBy("place")
    stretches = marks.select("user_id", "place", F.lag("place", 1, 0).over(by_user).alias("last"),
                             (F.row_number().over(by_user) - 1).alias("rated")
                             ).withColumn("free", F.col("last") - F.col("rated"))  # unrated places before the stretch
    stop = F.least(F.col("place") - 1, F.col("last") + count - F.col("free"))
    return (stretches.filter((F.col("free") < count) & (F.col("place") > F.col("last") + 1))
            .select("user_id", "last", "free", F.explode(F.sequence(F.col("last") + 1, stop)).alias("place"))
            .select("user_id", (F.col("free") + F.col("place") - F.col("last")).cast("int").alias("pos"), "place"))


def offsets_of(model: DataFrame, stage: str, key: str, kind: str, value: str) -> DataFrame:
    """One stage of a saved model (stage, key, n, effect) as (``key``, n, ``value``)."""
    return model.filter(F.col("stage") == stage).select(F.col("key").cast(kind).alias(key), "n", F.col("effect").alias(value))


def movie_scores(model: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(movie_id, title, n, score): catalogue movies with a movie offset, ``score`` their part of any prediction."""
    year, drama = offsets_of(model, "year", "_year", "string", "b_y"), offsets_of(model, "drama", "drama", "int", "b_d")
    keyed = with_model_keys(catalogue).join(offsets_of(model, "movie", "movie_id", "bigint", "b_i"), "movie_id")
    return (keyed.join(year.drop("n"), F.col("year").eqNullSafe(F.col("_year"))).join(drama.drop("n"), "drama")
            .select("movie_id", "title", "n", (F.col("b_i") + F.col("b_y") + F.col("b_d")).alias("score")))


def recommend(model: DataFrame, catalogue: DataFrame, rated: DataFrame, count: int = LIST_LENGTH) -> DataFrame:
    """(user_id, pos, movie_id, title, prediction): each user's highest predictions among movies not yet rated.

    ``rated`` holds (user_id, movie_id) of every rating; users without a user
    offset in ``model`` get no list.  Scores that agree to nine decimals tie,
    and the smaller movie_id comes first.
    """
    mean = model.filter("stage = 'mean'").first()["effect"]
    users = offsets_of(model, "user", "user_id", "bigint", "b_u")
    ranked = rank_movies(movie_scores(model, catalogue), [F.round("score", 9).desc(), F.col("movie_id")])
    return (first_unrated(ranked, rated, users, count).join(users, "user_id").join(ranked, "place")
            .select("user_id", "pos", "movie_id", "title", (F.lit(mean) + F.col("b_u") + F.col("score")).alias("prediction")))
