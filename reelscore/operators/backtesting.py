"""The offset model fitted once for many cut-off years, and scored on the year after each.

For a cut-off year the model may use only ratings given before it.  Instead of
one fit per year, every offset table holds an array with one slot per cut-off,
and a rating counts in the slots of all later years.  The stages are those of
``reelscore.operators.effects``; here the number of ratings also differs by slot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.materialize import materialize

SLOTS_PER_PASS = 24  # cut-off years fitted together; more years take further passes


def _slots(count: int, value) -> list[Column]:
    return [value(k) for k in range(count)]


def _offsets(grouped: DataFrame, key: str, count: int, lam: float) -> DataFrame:
    """(key, b): shrunken offsets from per-slot counts n<k> and residual sums s<k>; null where a slot has no rows."""
    return grouped.select(key, F.array(*_slots(
        count, lambda k: F.when(F.col(f"n{k}") > 0, F.col(f"s{k}") / (F.col(f"n{k}") + F.lit(lam))))).alias("b"))


def _regroup(df: DataFrame, keys: list[str], count: int, known: str | None = None) -> DataFrame:
    """Add up counts and residual sums per ``keys``, less the offsets ``known`` that all rows of a cell share."""
    def rest(k: int) -> Column:
        return F.col(f"s{k}") - F.col(f"n{k}") * F.coalesce(F.col(known)[k], F.lit(0.0)) if known else F.col(f"s{k}")
    return df.groupBy(*keys).agg(*_slots(count, lambda k: F.sum(f"n{k}").alias(f"n{k}")),
                                 *_slots(count, lambda k: F.sum(rest(k)).alias(f"s{k}")))


def _backtest_slots(rows: DataFrame, cutoffs: list[int], lam: float, name: str) -> DataFrame:
    n = len(cutoffs)

    def earlier(k: int, value: Column) -> Column:
        return F.when(F.col("rating_year") < cutoffs[k], value).otherwise(0)

    def counts() -> list[Column]:
        return _slots(n, lambda k: F.sum(earlier(k, F.lit(1))).alias(f"n{k}"))

    # Year and Drama flag are grouping keys, though a movie has one of each: text in an aggregate would make Spark sort all ratings.
    of_movie = ["movie_id", "year", "drama"]
    yearly = rows.groupBy(*of_movie, "rating_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    per_movie = materialize(yearly.groupBy(*of_movie).agg(
        *_slots(n, lambda k: F.sum(earlier(k, F.col("n"))).alias(f"n{k}")),
        *_slots(n, lambda k: F.sum(earlier(k, F.col("s"))).alias(f"s{k}"))), f"{name}-movie-sums")
    totals = per_movie.agg(*[F.sum(c).alias(c) for c in per_movie.columns if c not in of_movie]).first()
    mu = [totals[f"s{k}"] / totals[f"n{k}"] for k in range(n)]
    means = F.array(*[F.lit(m) for m in mu])

    movie = materialize(_offsets(_regroup(per_movie.withColumn("mu", means), ["movie_id"], n, "mu"), "movie_id", n, lam), f"{name}-movie")
    # Ratings go to their user's task; sums per slot are made there and not shuffled.  Each user
    # keeps the number of ratings per release year and Drama flag, which stands for the rows in later stages.
    residual = rows.join(movie.withColumnRenamed("b", "b_i"), "movie_id").drop("movie_id").repartition("user_id")
    cells = residual.groupBy("user_id", "year", "drama").agg(
        *counts(), *_slots(n, lambda k: F.sum(earlier(k, F.col("rating") - F.lit(mu[k]) - F.col("b_i")[k])).alias(f"s{k}")))
    cell = F.struct("year", "drama", *[f"n{k}" for k in range(n)])
    per_user = materialize(cells.groupBy("user_id").agg(
        *_slots(n, lambda k: F.sum(f"n{k}").alias(f"n{k}")), *_slots(n, lambda k: F.sum(f"s{k}").alias(f"s{k}")),
        F.collect_list(cell).alias("cells")), f"{name}-user-sums")
    user = _offsets(per_user, "user_id", n, lam)
    taken = _offsets(per_user, "cells", n, lam).select("b", F.explode("cells").alias("c")).groupBy("c.year", "c.drama").agg(
        *_slots(n, lambda k: F.lit(0).alias(f"n{k}")),
        *_slots(n, lambda k: F.sum(-F.col(f"c.n{k}") * F.coalesce(F.col("b")[k], F.lit(0.0))).alias(f"s{k}")))
    left = per_movie.join(movie, "movie_id").select("year", "drama", *_slots(n, lambda k: F.col(f"n{k}")), *_slots(
        n, lambda k: (F.col(f"s{k}") - F.col(f"n{k}") * (F.lit(mu[k]) + F.coalesce(F.col("b")[k], F.lit(0.0)))).alias(f"s{k}")))
    year_drama = materialize(_regroup(left.unionByName(taken), ["year", "drama"], n), f"{name}-year-drama")
    year = _offsets(_regroup(year_drama, ["year"], n), "year", n, lam).toDF("_year", "b_y")
    same_year = F.col("year").eqNullSafe(F.col("_year"))
    drama = _offsets(_regroup(year_drama.join(year, same_year), ["drama"], n, "b_y"), "drama", n, lam)

    # A year's own rows meet the offsets in the slot that holds everything before it, and take only that offset along.
    slot = F.array_position(F.array(*[F.lit(c) for c in cutoffs]), F.col("rating_year")).cast("int")
    tested = (rows.filter(F.col("rating_year").isin(cutoffs)).withColumn("slot", slot)
              .join(movie, "movie_id", "left").withColumn("b_i", F.get("b", F.col("slot") - 1)).drop("movie_id", "b")
              .join(user, "user_id", "left").withColumn("b_u", F.get("b", F.col("slot") - 1)).drop("user_id", "b")
              .join(year, same_year, "left").join(drama.withColumnRenamed("b", "b_d"), "drama", "left"))
    mean = F.get(means, F.col("slot") - 1)
    prediction = mean + F.col("b_i") + F.col("b_u") + F.get("b_y", F.col("slot") - 1) + F.get("b_d", F.col("slot") - 1)
    trained = F.element_at(F.array(*[F.lit(totals[f"n{k}"]) for k in range(n)]), F.col("slot"))
    scored = tested.select("rating_year", "rating", "slot", mean.alias("mean"), prediction.alias("prediction"))
    error = F.when(F.col("prediction").isNotNull(), F.pow(F.col("rating") - F.col("mean"), 2))
    return scored.groupBy("rating_year", "slot").agg(
        F.count("*").alias("test_rows"), F.count("prediction").alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"), F.sqrt(F.avg(error)).alias("mean_rmse")
    ).select("rating_year", trained.cast("long").alias("train_rows"), "test_rows", "scored_rows", "rmse", "mean_rmse")


def backtest(rows: DataFrame, lam: float, name: str = "backtest") -> DataFrame:
    """Fit on all earlier ratings and score each rating year but the first.

    ``rows`` holds user_id, movie_id, rating, rating_year, year and drama,
    the last two the same in all rows of a movie.
    Rows without a rating year are left out.  A row lacking any offset is
    unscored; ``mean_rmse`` is the error of the plain mean on the scored rows.

    The rows are written first.  Every pass below then reads a plain table
    instead of repeating the joins behind ``rows``, and Spark can split the
    ratings of a hot movie in the joins.
    """
    rows = materialize(rows.filter(F.col("rating_year").isNotNull()), f"{name}-rows")
    years = sorted(r[0] for r in rows.select("rating_year").distinct().collect())[1:]  # calendar years: at most 9,999
    parts = [_backtest_slots(rows, years[i:i + SLOTS_PER_PASS], lam, name) for i in range(0, len(years), SLOTS_PER_PASS)]
    if not parts:
        return rows.sparkSession.createDataFrame(
            [], "rating_year int, train_rows long, test_rows long, scored_rows long, rmse double, mean_rmse double")
    return reduce(DataFrame.unionByName, parts)
