"""Profiles of a rating set: binned group means, per-genre and per-flag means, per-user stats.

Every profile is a group-by with partial aggregation; a binned-mean
histogram is two of them (per key, then per bin), never a window that copies
the group mean to every row and then counts distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.columns import drama_flag, genre_tokens, round_to_grid, utc_year
from reelscore.operators.materialize import materialize


def mean_histogram(df: DataFrame, key: str | Column, value: str = "rating", k: int = 8,
                   count_name: str = "n") -> DataFrame:
    """Number of distinct keys per bin of their mean ``value``, bins of 1/k (halves to even)."""
    key_col = F.col(key) if isinstance(key, str) else key
    means = df.groupBy(key_col.alias("_key")).agg(F.avg(value).alias("_mean"))
    return (means.groupBy(round_to_grid("_mean", k).alias("bin"))
            .agg(F.count(F.lit(1)).alias(count_name)))


def with_group_mean_bin(df: DataFrame, key: str, value: str = "rating", k: int = 8,
                        out: str = "mean_bin") -> DataFrame:
    """Every row with its group's mean ``value`` rounded to 1/k, rows not collapsed.

    Written as an aggregate joined back on the key rather than a window, so a
    hot key is combined map-side instead of being sorted inside one task.  The
    means are written first, which lets Spark split a hot key in the join.
    """
    means = materialize(df.groupBy(key).agg(round_to_grid(F.avg(value), k).alias(out)), "group-means")
    return df.join(means, key, "left")


def genre_stats(df: DataFrame, genres: str = "genres", value: str = "rating") -> DataFrame:
    """Row count and mean ``value`` per genre token; a row counts in full for each of its tokens.

    A null genre list gives one null token, so such rows are kept.
    """
    tokens = df.select(F.explode_outer(genre_tokens(genres)).alias("genre"), F.col(value))
    return tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating"))


def drama_mean(df: DataFrame, genres: str = "genres", value: str = "rating") -> DataFrame:
    """Row count and mean ``value`` for Drama (1) and non-Drama (0) rows."""
    return (df.groupBy(drama_flag(genres).alias("drama"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating")))


def user_stats(df: DataFrame) -> DataFrame:
    """Per user: rows, mean rating, first and last non-null ts, distinct movies."""
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("movie_id").alias("movies"))


def set_profile(df: DataFrame) -> DataFrame:
    """Headline profile: rows, distinct users, movies and genre strings (null counted), mean rating."""
    genre_strings = F.count_distinct(F.struct(F.col("genres")))
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("movie_id").alias("n_movies"), genre_strings.alias("n_genre_strings"),
                  F.avg("rating").alias("mean_rating"))


def ordered_rows(order_cols: list[str]) -> list:
    """Ascending, nulls-first sort columns (strings compare by code point in Spark)."""
    return [F.col(c).asc_nulls_first() for c in order_cols]


def user_activity(df: DataFrame) -> DataFrame:
    """Per user and calendar year of rating: rows, share of the year's rows, mean rating, rows with half stars.

    The few years' totals are joined back; a window would sort a whole year in one task.
    """
    half = (F.col("rating") != F.floor("rating")).cast("long")
    per_user = materialize(df.groupBy("user_id", utc_year("ts").alias("year")).agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"), F.sum(half).alias("half_stars")), "user-years")
    totals = per_user.groupBy(F.col("year").alias("_year")).agg(F.sum("n").alias("_total"))
    return per_user.join(totals, F.col("year").eqNullSafe(F.col("_year"))).select(
        "user_id", "year", "n", (F.col("n") / F.col("_total")).alias("share"), "mean_rating", "half_stars")
