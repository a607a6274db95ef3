"""Top lists against a plain per-user search, and back-tests that do not depend on how years are grouped."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelscore.operators import backtesting
from reelscore.operators.recommending import first_unrated, recommend


def test_first_unrated_matches_search_per_user(spark):
    rng = random.Random(5)
    places = {movie: place for place, movie in enumerate(rng.sample(range(100, 130), 30), 1)}
    rated = {user: rng.sample(range(100, 135), size) for user, size in enumerate([0, 1, 5, 15, 27, 35])}
    got = first_unrated(spark.createDataFrame([(m, p) for m, p in places.items()], "movie_id long, place long"),
                        spark.createDataFrame([(u, m) for u, ms in rated.items() for m in ms * 2], "user_id long, movie_id long"),
                        spark.createDataFrame([(u,) for u in rated], "user_id long"), count=4)
    expected = [(u, pos, place) for u, ms in rated.items()
                for pos, place in enumerate(sorted(p for m, p in places.items() if m not in ms)[:4], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_equal_predictions_rank_by_movie_id(spark):
    model = spark.createDataFrame(
        [("mean", None, 3, 3.0), ("user", "1", 3, 0.5), ("drama", "0", 3, 0.0), ("year", "1994", 3, 0.0), ("year", None, 1, 0.25)]
        + [("movie", m, 1, b) for m, b in [("9", 0.5), ("10", 0.5 + 1e-12), ("11", 0.7), ("12", 0.25), ("13", 0.1)]],
        "stage string, key string, n long, effect double")
    titles = spark.createDataFrame([(m, "Harbor (1994)", None) for m in (9, 10, 11, 13, 14)] + [(12, None, "Comedy")],
                                   "movie_id long, title string, genres string")
    rows = recommend(model, titles, spark.createDataFrame([(1, 11), (1, 11), (1, 99)], "user_id long, movie_id long"), count=3)
    got = [(r.pos, r.movie_id, round(r.prediction, 6)) for r in rows.orderBy("pos").collect()]
    assert got == [(1, 9, 4.0), (2, 10, 4.0), (3, 12, 4.0)]


def test_backtest_does_not_depend_on_years_per_pass(spark, monkeypatch):
    rng = random.Random(8)
    rows = spark.createDataFrame(
        [(rng.randrange(6), rng.randrange(8), rng.randrange(1, 11) / 2, rng.choice([None, 2001, 2002, 2004, 2005, 2009]),
          rng.choice([None, "1994", "1999"]), rng.randrange(2)) for _ in range(300)],
        "user_id long, movie_id long, rating double, rating_year int, year string, drama int")
    whole = backtesting.backtest(rows, 1.5).orderBy("rating_year").collect()
    monkeypatch.setattr(backtesting, "SLOTS_PER_PASS", 2)
    parts = backtesting.backtest(rows, 1.5).orderBy("rating_year").collect()
    assert [r.rating_year for r in whole] == [2002, 2004, 2005, 2009]
    assert [tuple(r) for r in parts] == [pytest.approx(tuple(r)) for r in whole]
    assert backtesting.backtest(rows.filter("rating_year = 2001"), 1.5).count() == 0


def test_backtest_never_sorts_ratings_to_add_them_up(spark, monkeypatch):
    titles = spark.createDataFrame([(m, "1994", m % 2) for m in range(5)], "movie_id long, year string, drama int")
    rows = spark.createDataFrame([(u, m, 3.0, 2001 + u % 3) for u in range(6) for m in range(5)],
                                 "user_id long, movie_id long, rating double, rating_year int").join(titles, "movie_id", "left")
    plans, write = {}, backtesting.materialize

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(backtesting, "materialize", noted)
    assert backtesting.backtest(rows, 1.5).count() == 2
    assert "SortAggregate" not in plans["backtest-movie-sums"]
    assert "Join" not in plans["backtest-movie-sums"]  # the titles are joined to the ratings once, before


def test_backtest_counts_rows_without_user_or_movie(spark):
    rows = spark.createDataFrame(
        [(1, 1, 4.0, 2001), (None, 1, 2.0, 2001), (1, None, 3.0, 2001), (1, 1, 1.0, None),
         (1, 1, 5.0, 2002), (1, 1, 5.0, 2002), (None, 1, 1.0, 2002), (1, None, 2.0, 2002)],
        "user_id long, movie_id long, rating double, rating_year int").selectExpr("*", "CAST(NULL AS STRING) AS year", "0 AS drama")
    assert [tuple(r) for r in backtesting.backtest(rows, 0.0).collect()] == [(2002, 3, 4, 2, pytest.approx(1.0), pytest.approx(2.0))]
