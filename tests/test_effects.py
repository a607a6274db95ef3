"""The offset models on a 16-rating case whose effects are known as exact fractions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelscore.operators.effects import fit_effects
from reelscore.operators.splitting import Strata, return_unseen
from reelscore.plans.holdout import Holdout
from reelscore.plans.models import evaluate_holdout

ITEMS = [
    (1, "Alpha (1995)", "Action|Drama"),
    (2, "Beta: The Return (1995)", "Comedy"),
    (3, "Gamma (Cut 2001) (1968)", "Drama|Film-Noir|Sci-Fi"),
    (4, '"Delta", L\'été (2004)', "Action|Sci-Fi"),
    (5, "Epsilon (2004)", "(no genres listed)"),
    (6, "Unrated (1980)", "Western"),
]
RATINGS = [
    (1, 1, 5.0, 1001), (1, 2, 3.0, 1002), (1, 3, 4.5, 1003), (2, 1, 4.0, 1004), (2, 2, 2.0, 1005),
    (2, 4, 3.0, 1006), (3, 2, 1.0, 1007), (3, 3, 4.0, 1008), (3, 4, 2.5, 1009), (4, 1, 3.5, 1010),
    (1, 4, 4.0, 1011), (2, 3, 3.5, 1012), (3, 1, 3.0, 1013), (4, 2, 2.5, 1014), (4, 5, 0.5, 1015),
    (5, 1, 4.5, 1016),
]


@pytest.fixture(scope="module")
def small_split(spark):
    items = spark.createDataFrame(ITEMS, "movie_id long, title string, genres string")
    ratings = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double, ts long")
    enriched = ratings.join(items, "movie_id", "left").select("user_id", "movie_id", "rating", "ts", "title", "genres")
    # The sampler is skipped: the rows after ts 1010 are the candidates.
    marked = enriched.withColumn("stratum", F.lit(0)).withColumn("candidate", F.col("ts") > 1010)
    rows = return_unseen(marked)
    return Holdout(rows=rows, strata=Strata(breaks=(), sizes={}, quotas={}))


def test_return_step_moves_unseen_user_and_movie(small_split):
    rows = {r["ts"]: r["split"] for r in small_split.rows.collect()}
    assert rows[1015] == "train" and rows[1016] == "train"
    assert sorted(ts for ts, s in rows.items() if s == "validation") == [1011, 1012, 1013, 1014]


def test_unshrunk_offsets_are_exact(small_split):
    fit = fit_effects(small_split.train, (0.0,), name="small")
    assert fit.mu == pytest.approx(25 / 8)
    b_i = {r["movie_id"]: r["b"][0] for r in fit.movie.collect()}
    assert [b_i[i] for i in range(1, 6)] == pytest.approx([9 / 8, -9 / 8, 9 / 8, -3 / 8, -21 / 8])
    b_u = {r["user_id"]: r["b"][0] for r in fit.user.collect()}
    assert [b_u[u] for u in range(1, 6)] == pytest.approx([2 / 3, 0, -1 / 2, -3 / 8, 1 / 4])
    b_y = {r["year"]: r["b"][0] for r in fit.year.collect()}
    assert [b_y["1968"], b_y["1995"], b_y["2004"]] == pytest.approx([-1 / 12, -17 / 168, 7 / 24])
    b_d = {r["drama"]: r["b"][0] for r in fit.drama.collect()}
    assert [b_d[0], b_d[1]] == pytest.approx([23 / 1008, -23 / 1008])


def test_leaderboard_and_sweep(small_split):
    ev = evaluate_holdout(small_split, name="small-models")
    sweep = dict(ev.sweep)
    assert [sweep[lam] for lam in (0.0, 0.5, 1.0, 5.0, 10.0)] == pytest.approx(
        [0.668507, 0.788345, 0.824314, 0.781039, 0.694275], abs=1e-6)
    assert ev.best_lambda == 0.0
    preds = {r["ts"]: r["p"] for r in ev.scored.select("ts", F.col("p_drama").alias("p")).collect()}
    assert [preds[t] for t in (1011, 1012, 1013, 1014)] == pytest.approx(
        [3.731151, 4.143849, 3.625992, 1.546627], abs=1e-6)
    cols = ev.prediction_columns()
    row = ev.scored.agg(*[F.sqrt(F.avg(F.pow(F.col("rating") - c, 2))).alias(k) for k, c in cols.items()]).first()
    expected = [0.572822, 1.133021, 0.857081, 0.992157, 0.746810, 0.689822, 0.668507, 0.668507, 0.661438]
    keys = ["global", "lm_movie", "lm_movie_user", "movie", "user", "year", "drama", "regularized", "rounded"]
    assert [row[k] for k in keys] == pytest.approx(expected, abs=1e-6)


def test_training_error_never_rises_when_a_stage_is_added(small_split):
    fit = fit_effects(small_split.train, (0.0,), name="small-train-error")
    from reelscore.operators.effects import with_model_keys
    scored = fit.attach(with_model_keys(small_split.train))
    preds = fit.prefix_predictions(0)
    row = scored.agg(*[F.avg(F.pow(F.col("rating") - preds[k], 2)).alias(k)
                       for k in ("movie", "user", "year", "drama")]).first()
    errors = [row[k] for k in ("movie", "user", "year", "drama")]
    assert all(b <= a + 1e-12 for a, b in zip(errors, errors[1:]))


def test_each_sweep_slot_equals_a_single_fit(small_split):
    grid = fit_effects(small_split.train, (0.0, 2.5, 7.0), name="small-grid")
    single = fit_effects(small_split.train, (2.5,), name="small-single")
    a = {r["user_id"]: r["b"][1] for r in grid.user.collect()}
    b = {r["user_id"]: r["b"][0] for r in single.user.collect()}
    assert a == pytest.approx(b)


def test_titles_beside_the_ratings_give_the_same_fit(spark, small_split):
    ratings, lams = small_split.ratings("train"), (0.0, 2.5, 7.0)
    beside = fit_effects(ratings, lams, name="small-beside", movies=spark.createDataFrame(ITEMS, "movie_id long, title string, genres string"))
    within = fit_effects(small_split.train, lams, name="small-within")
    for stage in ("movie", "user", "year", "drama"):
        a, b = ({r[0]: (r["n"], r["b"]) for r in getattr(fit, stage).collect()} for fit in (beside, within))
        assert a.keys() == b.keys()
        assert all(a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1]) for k in a)
    one = beside.at(1)
    got = one.attach(ratings).select("ts", one.predictions(0).alias("p"))
    expected = within.attach(small_split.train).select("ts", within.predictions(1).alias("p"))
    assert {r["ts"]: r["p"] for r in got.collect()} == pytest.approx({r["ts"]: r["p"] for r in expected.collect()})
