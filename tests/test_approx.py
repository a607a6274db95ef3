"""Approximate statistics stay within their stated error against exact values."""

from __future__ import annotations

import math

import pandas as pd

from reelscore.plans.reports import approx_distinct_counts, approx_rating_breaks

SCALE = [x / 2 for x in range(1, 11)]


def _valid(data_root, scale):
    pdf = pd.read_parquet(f"{data_root}/{scale}/ratings.parquet")
    return pdf[pdf["rating"].isin(SCALE)]


def test_breaks_within_rank_bound(spark, data_root):
    for scale in ("sf0.01", "odd"):
        valid = _valid(data_root, scale)
        values = sorted(valid["rating"])
        n = len(values)
        got = {r["p"]: r["value"] for r in approx_rating_breaks(spark, f"{data_root}/{scale}").collect()}
        assert got[0.0] == values[0] and got[1.0] == values[-1]
        for p in (0.25, 0.5, 0.75):
            target = math.ceil(p * n)
            lo = values.index(got[p]) + 1
            hi = n - values[::-1].index(got[p])
            assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_distinct_counts_within_two_percent(spark, data_root):
    valid = _valid(data_root, "sf0.01")
    row = approx_distinct_counts(spark, f"{data_root}/sf0.01").first()
    exact = {"users": valid["user_id"].nunique(), "movies": valid["movie_id"].nunique(),
             "pairs": len(valid[["user_id", "movie_id"]].drop_duplicates())}
    for k, v in exact.items():
        assert abs(row[k] - v) <= 0.02 * v
