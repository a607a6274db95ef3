"""Additive offset model: mean + movie + user + release year + Drama, with shrinkage.

The model is one ordered pass, not a joint fit::

    mu     = mean rating over train
    b_i[m] = sum(r - mu)                   / (n_m + lam)   per movie
    b_u[u] = sum(r - mu - b_i)             / (n_u + lam)   per user
    b_y[y] = sum(r - mu - b_i - b_u)       / (n_y + lam)   per release year
    b_d[d] = sum(r - mu - b_i - b_u - b_y) / (n_d + lam)   per Drama flag
    pred   = mu + b_i + b_u + b_y + b_d

A whole grid of lambdas is fitted at once: every effect table holds an array
with one offset per lambda, and each stage computes one sum per lambda in the
same aggregation, so the 21-value sweep costs the same passes as one fit.

The training rows are shuffled twice at most, always as single numbers and
never as one sum per lambda.  A first aggregation, combined map-side, gives
count and rating sum of each movie, from which mu and every b_i follow.  The
rows then meet these two numbers and go to their user's task, which works out
the user's offsets and keeps how many ratings the user gave per release year
and Drama flag.  All residual sums by (year, drama) follow from the two tables:
the movies' sums less each user's offset times these counts.  The Drama
residual sum of a flag is the sum over its years of (S[y,d] - n[y,d] * b_y[y]).
Tables that are read more than once are written to the shared work folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.columns import drama_flag, title_year
from reelscore.operators.cleaning import clean_catalogue
from reelscore.operators.materialize import materialize

LAMBDA_GRID = tuple(i * 0.5 for i in range(21))  # 0, 0.5, ..., 10
STAGES = ("movie", "user", "year", "drama")
STAGE_KEYS = {"movie": "movie_id", "user": "user_id", "year": "year", "drama": "drama"}


def with_model_keys(df: DataFrame) -> DataFrame:
    """Add the release ``year`` (text, null for a null title) and the 0/1 ``drama`` flag."""
    return df.withColumn("year", title_year("title")).withColumn("drama", drama_flag("genres"))


def _shrunk(sums: list[Column], n: Column, lams: tuple[float, ...]) -> Column:
    return F.array(*[s / (n + F.lit(lam)) for s, lam in zip(sums, lams)])


@dataclass(frozen=True)
class EffectsFit:
    """Fitted offsets for every lambda of ``lams``; each table is (key, n, b array).

    ``movie`` also holds what its offsets are worked out from (``rest``, the
    movie's sum of deviations from mu) and the movie's year and drama.
    """

    mu: float
    n: int
    lams: tuple[float, ...]
    movie: DataFrame
    user: DataFrame
    year: DataFrame
    drama: DataFrame

    def slot(self, lam: float) -> int:
        return self.lams.index(lam)

    def attach(self, df: DataFrame) -> DataFrame:
        """Look up all four offset arrays (b_i, b_u, b_y, b_d) for each row; missing keys give null offsets.

        ``df`` needs movie_id and user_id.  Year matching is null-safe, so a
        null year meets the null-year group.  Rows of a movie carry two
        numbers to their user's offsets, not an array.
        """
        movie = self.movie.select("movie_id", F.col("n").alias("_n"), F.col("rest").alias("_rest"), F.col("year").alias("_year"),
                                  F.col("drama").alias("_drama"))
        year = self.year.select(F.col("year").alias("_y"), F.col("b").alias("b_y"))
        drama = self.drama.select(F.col("drama").alias("_d"), F.col("b").alias("b_d"))
        return (df.join(movie, "movie_id", "left").join(self.user.select("user_id", F.col("b").alias("b_u")), "user_id", "left")
                .join(F.broadcast(year), F.col("_year").eqNullSafe(F.col("_y")), "left")
                .join(F.broadcast(drama), F.col("_drama") == F.col("_d"), "left")
                .withColumn("b_i", _shrunk([F.col("_rest")] * len(self.lams), F.col("_n"), self.lams)).drop("_n", "_rest", "_year", "_drama", "_y", "_d"))

    def at(self, slot: int) -> EffectsFit:
        """The fit at one lambda alone, as its slot 0."""
        tables = {stage: getattr(self, stage).withColumn("b", F.array(F.col("b")[slot])) for stage in STAGES}
        return replace(self, lams=(self.lams[slot],), **tables)

    def predictions(self, slot: int) -> Column:
        """mu + b_i + b_u + b_y + b_d at one lambda slot; null when an offset is missing."""
        return (F.lit(self.mu) + F.col("b_i")[slot] + F.col("b_u")[slot]
                + F.col("b_y")[slot] + F.col("b_d")[slot])

    def all_predictions(self) -> Column:
        """An array with ``predictions`` of every slot; null when an offset is missing."""
        # One loop per offset: as 21 separate sums the generated code gets too long for the JVM to compile.
        out = F.transform("b_i", lambda b: F.lit(self.mu) + b)
        for offsets in ("b_u", "b_y", "b_d"):
            out = F.zip_with(out, offsets, lambda a, b: a + b)
        return out

    def prefix_predictions(self, slot: int = 0) -> dict[str, Column]:
        """The nested models at one slot: movie, movie+user, +year, +Drama."""
        p_movie = F.lit(self.mu) + F.col("b_i")[slot]
        p_user = p_movie + F.col("b_u")[slot]
        p_year = p_user + F.col("b_y")[slot]
        return {"movie": p_movie, "user": p_user, "year": p_year, "drama": p_year + F.col("b_d")[slot]}

    def tables(self, slot: int) -> DataFrame:
        """Long form at one slot: (stage, key, n, effect) plus the 'mean' row."""
        spark = self.movie.sparkSession
        parts = [
            getattr(self, stage).select(F.lit(stage).alias("stage"),
                                        F.col(STAGE_KEYS[stage]).cast("string").alias("key"),
                                        F.col("n").cast("long").alias("n"), F.col("b")[slot].alias("effect"))
            for stage in STAGES
        ]
        mean = spark.createDataFrame([("mean", None, int(self.n), float(self.mu))],
                                     "stage string, key string, n long, effect double")
        out = mean
        for p in parts:
            out = out.unionByName(p)
        return out


def fit_effects(train: DataFrame, lams: tuple[float, ...] = LAMBDA_GRID, name: str = "effects",
                movies: DataFrame | None = None) -> EffectsFit:
    """Fit the four offset stages on ``train`` (user_id, movie_id, rating) for every lambda.

    ``movies`` has title and genres, one row per movie; without it they are taken from ``train``.
    """
    keys = with_model_keys(clean_catalogue(train) if movies is None else movies).select("movie_id", "year", "drama")
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    per_movie = materialize(counts.join(keys, "movie_id", "left").withColumn("drama", F.coalesce("drama", F.lit(0))), f"{name}-movie-sums")
    total = per_movie.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    n_all = int(total["n"] or 0)
    if n_all == 0:
        raise ValueError("cannot fit offsets on an empty training set")
    mu = float(total["s"]) / n_all

    slots = range(len(lams))
    sums = [f"s{k}" for k in slots]
    n, rest = F.col("n"), F.col("s") - F.col("n") * F.lit(mu)
    movie = per_movie.select("movie_id", "n", rest.alias("rest"), "year", "drama", _shrunk([rest] * len(lams), n, lams).alias("b"))

    rated = train.select("user_id", "movie_id", "rating").join(
        movie.select("movie_id", F.col("n").alias("movie_n"), "rest", "year", "drama"), "movie_id", "left")
    left = [F.sum(F.col("rating") - F.lit(mu) - F.col("rest") / (F.col("movie_n") + F.lit(lam))).alias(s) for s, lam in zip(sums, lams)]
    # Both aggregations run where the rows of a user are, so sums per lambda are not shuffled.
    cells = rated.drop("movie_id").repartition("user_id").groupBy("user_id", "year", "drama").agg(F.count(F.lit(1)).alias("n"), *left)
    users = materialize(
        cells.groupBy("user_id").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums],
                                     F.collect_list(F.struct("year", "drama", "n")).alias("cells"))
        .select("user_id", "n", _shrunk([F.col(s) for s in sums], n, lams).alias("b"), "cells"), f"{name}-user")

    of_movies = per_movie.groupBy("year", "drama").agg(
        F.sum("n").alias("n"), *[F.sum(rest - n * rest / (n + F.lit(lam))).alias(s) for s, lam in zip(sums, lams)])
    of_users = users.select("b", F.explode("cells").alias("cell")).groupBy("cell.year", "cell.drama").agg(
        F.lit(0).alias("n"), *[F.sum(-F.col("cell.n") * F.col("b")[k]).alias(s) for k, s in enumerate(sums)])
    year_drama = materialize(
        of_movies.unionByName(of_users).groupBy("year", "drama").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums]),
        f"{name}-year-drama")

    year = (year_drama.groupBy("year").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums])
            .select("year", "n", _shrunk([F.col(s) for s in sums], n, lams).alias("b")))

    yb = year.select(F.col("year").alias("_y"), F.col("b").alias("b_y"))
    drama_sums = (year_drama.join(yb, year_drama["year"].eqNullSafe(yb["_y"]), "left")
                  .groupBy("drama").agg(F.sum("n").alias("n"),
                                        *[F.sum(F.col(s) - F.col("n") * F.col("b_y")[k]).alias(s)
                                          for k, s in enumerate(sums)]))
    drama = drama_sums.select("drama", "n", _shrunk([F.col(s) for s in sums], n, lams).alias("b"))
    # movie, year and drama are one projection or a tiny aggregate away from a
    # materialized table, so they are left lazy.
    return EffectsFit(mu=mu, n=n_all, lams=tuple(lams), movie=movie, user=users.drop("cells"), year=year, drama=drama)
