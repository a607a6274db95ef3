"""Streaming jobs: restarts neither lose nor repeat rows, and the result equals the batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelscore.operators.cleaning import latest_ratings, validate_ratings
from reelscore.sources.lines import parse_rating_lines
from reelscore.streaming import jobs


def test_rating_files_stream_equals_batch_parse(spark, data_root, tmp_work):
    base = os.path.join(tmp_work, "rating-stream")
    lines = spark.read.parquet(f"{data_root}/sf0.001/rating_lines.parquet")
    files = sorted(r["file"] for r in lines.select("file").distinct().collect())
    for wave in (files[1::2], files[::2]):  # files arrive out of order, with a restart in between
        lines.filter(F.col("file").isin(wave)).repartition(max(1, len(wave)), "file").write.mode("append").parquet(f"{base}/landing")
        jobs.ingest_rating_files(spark, f"{base}/landing", f"{base}/out", f"{base}/ck", max_files=1).awaitTermination()
    # a third run with nothing new changes nothing
    jobs.ingest_rating_files(spark, f"{base}/landing", f"{base}/out", f"{base}/ck").awaitTermination()
    got = jobs.read_ingested_ratings(spark, f"{base}/out")
    expected = parse_rating_lines(lines)[0]
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_latest_ratings_stream_equals_batch(spark, data_root, tmp_work):
    base = os.path.join(tmp_work, "latest-stream")
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    chunked = ratings.withColumn("_c", F.floor(F.col("_metadata.row_index") / 3000))
    for c in sorted(r["_c"] for r in chunked.select("_c").distinct().collect()):
        chunked.filter(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(f"{base}/landing")
        jobs.latest_ratings_stream(spark, f"{base}/landing", f"{base}/changes", f"{base}/ck").awaitTermination()
    got = jobs.read_latest_ratings(spark, f"{base}/changes")
    expected = latest_ratings(validate_ratings(ratings)[0])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    stats_base = os.path.join(tmp_work, "stats-stream")
    jobs.movie_stats_stream(spark, f"{base}/landing", f"{stats_base}/changes", f"{stats_base}/ck", max_files=2).awaitTermination()
    stats = {r["movie_id"]: (r["n"], r["mean_rating"]) for r in jobs.read_movie_stats(spark, f"{stats_base}/changes").collect()}
    valid = validate_ratings(ratings)[0].groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    for r in valid.collect():
        assert stats[r["movie_id"]][0] == r["n"] and abs(stats[r["movie_id"]][1] - r["m"]) < 1e-9

    # A batch written again (as after a crash) counts once, and another checkpoint is refused.
    changes = spark.read.parquet(f"{stats_base}/changes").filter("batch_id = 0")
    spark.createDataFrame(changes.toPandas(), changes.schema).write.mode("append").parquet(f"{stats_base}/changes")
    again = {r["movie_id"]: (r["n"], r["mean_rating"]) for r in jobs.read_movie_stats(spark, f"{stats_base}/changes").collect()}
    assert {k: v[0] for k, v in again.items()} == {k: v[0] for k, v in stats.items()}
    with pytest.raises(ValueError):
        jobs.movie_stats_stream(spark, f"{base}/landing", f"{stats_base}/changes", f"{stats_base}/other")


def test_archive_stream_equals_the_batch_job(spark, data_root, tmp_work):
    from reelscore.plans.ingest import ingest_archives
    base, data_dir = os.path.join(tmp_work, "archive-stream"), f"{data_root}/sf0.001"
    spark.read.parquet(f"{data_dir}/archives.parquet").repartition(2, "path").write.parquet(f"{base}/landing")
    for _ in range(2):  # the second run finds nothing new
        jobs.archive_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck", max_files=1).awaitTermination()
    got = jobs.read_archive_table(spark, f"{base}/out", "report")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ingest_archives(spark, data_dir).collect()))
