"""Properties of the stratified holdout: exact quotas, conservation, no unseen keys, partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscore.operators.splitting import candidate_quota, hash_rows, interpolated_quantiles, mark_candidates
from reelscore.plans.holdout import split_rows


def _rows(spark, data):
    return spark.createDataFrame(data, "user_id long, movie_id long, rating double, ts long, title string, genres string")


def test_quota_is_integer_ceiling():
    assert [candidate_quota(n) for n in (1, 10, 11, 20, 21)] == [1, 1, 2, 2, 3]


def test_interpolated_quantiles_match_linear_rule():
    # positions p*(n-1) over the sorted values 1, 2, 2, 4
    assert interpolated_quantiles([(1.0, 1), (2.0, 2), (4.0, 1)]) == [1.0, 1.75, 2.0, 2.5, 4.0]


def test_strata_of_1_10_and_11_rows_give_1_1_and_2_candidates(spark):
    data = [(u, 1, 1.0, u, "a (2000)", "Drama") for u in range(1)]
    data += [(100 + u, 1, 3.0, u, "a (2000)", "Drama") for u in range(10)]
    data += [(200 + u, 1, 5.0, u, "a (2000)", "Drama") for u in range(11)]
    marked, strata = mark_candidates(hash_rows(_rows(spark, data)), "_h")
    got = {r["stratum"]: r["c"] for r in marked.groupBy("stratum").agg(F.sum(F.col("candidate").cast("int")).alias("c")).collect()}
    assert sum(got.values()) == 1 + 1 + 2
    assert strata.quotas == {s: candidate_quota(n) for s, n in strata.sizes.items()}


def test_constant_rating_is_one_stratum(spark):
    data = [(u, u % 7, 4.0, u, "a (2000)", "Drama") for u in range(50)]
    marked, strata = mark_candidates(hash_rows(_rows(spark, data)), "_h")
    assert strata.breaks == (4.0,) and strata.sizes == {0: 50}
    assert marked.filter("candidate").count() == 5


def test_split_laws_on_real_tables(spark, data_root):
    from reelscore.plans.holdout import enriched
    data_dir = f"{data_root}/sf0.001"
    split = split_rows(enriched(spark, data_dir), name="laws")
    rows = split.rows
    assert rows.count() == enriched(spark, data_dir).count()
    train_users = split.train.select("user_id").distinct()
    train_movies = split.train.select("movie_id").distinct()
    assert split.validation.join(train_users, "user_id", "left_anti").count() == 0
    assert split.validation.join(train_movies, "movie_id", "left_anti").count() == 0
    per = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("candidate").cast("int")).alias("c"))
    for r in per.collect():
        assert r["c"] == candidate_quota(r["n"])


def test_same_split_under_any_partitioning(spark, data_root):
    from reelscore.plans.holdout import enriched
    base = enriched(spark, f"{data_root}/sf0.001")
    results = []
    for parts in (1, 3, 7):
        split = split_rows(base.repartition(parts), name=f"parts-{parts}")
        results.append(sorted(tuple(r) for r in split.validation.collect()))
    assert results[0] == results[1] == results[2]


def test_readers_of_validation_ratings_read_the_candidates_alone(spark, data_root):
    from reelscore.plans.holdout import holdout
    split = holdout(spark, f"{data_root}/sf0.001")
    assert split.ratings("validation").count() == split.validation.count() > 0
    assert all("holdout-candidates" in path for path in split.ratings("validation").inputFiles())
    stored = spark.read.parquet(next(path for path in split.ratings("train").inputFiles() if "candidates" not in path))
    assert "title" not in stored.columns and "genres" not in stored.columns


def test_repeated_rows_in_the_boundary_bucket(spark):
    # One row repeated many times sits at the quota boundary; the count of candidates stays exact.
    data = [(1, 1, 3.0, 5, "a (2000)", "Drama")] * 40 + [(u, 2, 3.0, u, "b (2001)", "Comedy") for u in range(2, 62)]
    marked, strata = mark_candidates(hash_rows(_rows(spark, data)), "_h")
    assert marked.filter("candidate").count() == candidate_quota(100)
    assert marked.count() == 100


def test_row_range_matches_row_numbers(spark, data_root):
    from conftest import duck, normalized
    from reelscore.plans.holdout import HOLDOUT_SPLIT_CTE, train_rows
    from reelscore.plans.profiles import row_range
    data_dir = f"{data_root}/sf0.001"
    got = normalized(tuple(r) for r in row_range(train_rows(spark, data_dir), 1001, 1250, name="rr").collect())
    sql = HOLDOUT_SPLIT_CTE + """
    SELECT * FROM (SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, ts NULLS FIRST,
                          rating NULLS FIRST, title NULLS FIRST, genres NULLS FIRST) AS pos,
                          user_id, movie_id, rating, ts, title, genres FROM train) WHERE pos BETWEEN 1001 AND 1250"""
    expected = normalized(duck(data_dir).execute(sql).fetchall())
    assert len(got) == 250
    # identical rows may swap positions, so compare rows without pos and the positions separately
    assert normalized(r[1:] for r in got) == normalized(r[1:] for r in expected)
    assert sorted(r[0] for r in got) == list(range(1001, 1251))


def test_replaced_ratings_give_a_new_split(spark, data_root, tmp_work):
    from reelscore.plans.holdout import holdout_split
    data_dir = f"{tmp_work}/replaced"
    spark.read.parquet(f"{data_root}/sf0.001/movies.parquet").write.parquet(f"{data_dir}/movies.parquet")
    for rows in (1000, 2000):
        data = [(u % 50, u % 9, 4.0, u, None, None) for u in range(rows)]
        _rows(spark, data).drop("title", "genres").write.mode("overwrite").parquet(f"{data_dir}/ratings.parquet")
        assert holdout_split(spark, data_dir).count() == rows


def test_joins_split_a_hot_movie(spark):
    from reelscore.operators.cleaning import clean_catalogue, enrich_ratings
    from reelscore.operators.materialize import materialize
    from reelscore.operators.profiling import with_group_mean_bin
    from reelscore.operators.splitting import return_unseen
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        ids = F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id") % 999)
        rows = materialize(spark.range(0, 80000, 1, 8).select(ids.alias("user_id"), ids.alias("movie_id"), (F.col("id") % 5 + 0.0).alias(
            "rating"), F.col("id").alias("ts"), (F.col("id") % 2 == 0).alias("candidate")), "hot")
        movies = materialize(clean_catalogue(rows.selectExpr("movie_id", "'a' AS title", "'b' AS genres")), "hot-movies")
        for joined in (enrich_ratings(rows, movies), with_group_mean_bin(rows, "user_id"), return_unseen(rows)):
            assert len(joined.collect()) == 80000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
