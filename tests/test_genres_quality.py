"""Genre features, quality reports and upserts against brute-force versions on small or real tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from reelscore.operators.quality import late_rows, rating_quality_report, with_stored_order
from reelscore.plans.ingest import merge_catalogue, merge_ratings


def test_late_rows_match_a_scan_in_stored_order(spark, data_root):
    path = f"{data_root}/sf0.001/ratings.parquet"
    got = late_rows(with_stored_order(spark.read.parquet(path))).count()
    pdf = pd.read_parquet(path)
    late, best = 0, {}
    for u, ts in zip(pdf["user_id"], pdf["ts"]):
        if pd.isna(ts):
            continue
        if u in best and ts < best[u]:
            late += 1
        best[u] = max(best.get(u, ts), ts)
    assert got == late


def test_rating_quality_report_matches_pandas(spark, data_root):
    path = f"{data_root}/odd"
    ratings = spark.read.parquet(f"{path}/ratings.parquet")
    movies = spark.read.parquet(f"{path}/movies.parquet")
    got = {r["check"]: r["n"] for r in rating_quality_report(ratings, movies).collect()}
    pdf = pd.read_parquet(f"{path}/ratings.parquet")
    scale = {x / 2 for x in range(1, 11)}
    assert got["null rating"] == int(pdf["rating"].isna().sum())
    assert got["off scale"] == int((pdf["rating"].notna() & ~pdf["rating"].isin(scale)).sum())
    assert got["null ts"] == int(pdf["ts"].isna().sum())
    known = set(pd.read_parquet(f"{path}/movies.parquet")["movie_id"])
    assert got["unknown movie"] == int((~pdf["movie_id"].isin(known)).sum())
    assert got["repeat row"] == len(pdf) - len(pdf.drop_duplicates())
    assert got["re-rated"] == len(pdf) - len(pdf[["user_id", "movie_id"]].drop_duplicates())


def test_merge_ratings_is_idempotent(spark):
    target = spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, None), (2, 1, 2.0, 5)], "user_id long, movie_id long, rating double, ts long")
    batch = spark.createDataFrame([(1, 1, 5.0, 10), (1, 2, 1.0, 1), (2, 1, 1.0, 4), (3, 3, 2.5, 1), (3, 3, 4.5, 1)],
                                  "user_id long, movie_id long, rating double, ts long")
    once = merge_ratings(target, batch)
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"], r["source"]) for r in once.collect()}
    assert got == {(1, 1): (5.0, 10, "batch"), (1, 2): (1.0, 1, "batch"), (2, 1): (2.0, 5, "table"), (3, 3): (4.5, 1, "batch")}
    twice = merge_ratings(once.drop("source"), batch)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_merge_catalogue_takes_last_batch_line(spark):
    target = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B (1991)", None)], "movie_id long, title string, genres string")
    batch = spark.createDataFrame([("f1", 2, 1, "New A", "Comedy"), ("f1", 9, 1, "Newer A", "War"), ("f0", 50, 3, "C", "")],
                                  "file string, line_no long, movie_id long, title string, genres string")
    got = {r["movie_id"]: (r["title"], r["genres"], r["source"]) for r in merge_catalogue(target, batch).collect()}
    assert got == {1: ("Newer A", "War", "batch"), 2: ("B (1991)", None, "table"), 3: ("C", "", "batch")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_catalogue_one_row_per_id(spark, data_root, scale):
    from reelscore.plans.ingest import clean_catalogue
    movies = spark.read.parquet(f"{data_root}/{scale}/movies.parquet")
    cat = clean_catalogue(spark, f"{data_root}/{scale}")
    assert cat.count() == movies.select("movie_id").distinct().count()
    assert cat.groupBy("movie_id").count().filter(F.col("count") > 1).count() == 0


def test_stored_order_follows_part_numbers(spark, tmp_work):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pathlib import Path
    folder = Path(tmp_work) / "parts"
    folder.mkdir()
    for part, ts in ((99999, 10), (100000, 5)):
        pq.write_table(pa.table({"user_id": [1], "ts": [ts]}), folder / f"part-{part}.parquet")
    assert [r["ts"] for r in late_rows(with_stored_order(spark.read.parquet(str(folder)))).collect()] == [5]
