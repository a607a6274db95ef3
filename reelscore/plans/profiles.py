"""Profiles and checks of the training set and of the split itself.

All jobs read the materialized split of ``reelscore.plans.holdout``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.functions.columns import title_year
from reelscore.operators import profiling, quality
from reelscore.operators.materialize import exact_rank, materialize
from reelscore.plans.holdout import ENRICHED_COLUMNS, HOLDOUT_SPLIT_CTE, holdout, train_ratings, train_rows, valid_ratings

# Total order of training rows used for previews and chunked processing.
ROW_ORDER = ["user_id", "movie_id", "ts", "rating", "title", "genres"]


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per 1/8-star bin of their mean training rating."""
    return profiling.mean_histogram(train_ratings(spark, data_dir), "user_id", count_name="users")


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per 1/8-star bin of their mean training rating."""
    return profiling.mean_histogram(train_ratings(spark, data_dir), "movie_id", count_name="movies")


def year_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years per 1/8-star bin of the mean training rating of their ratings (null year is one year)."""
    return profiling.mean_histogram(train_rows(spark, data_dir), title_year("title"), count_name="years")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and mean rating per genre token, a rating counting in full for each of its genres."""
    return profiling.genre_stats(train_rows(spark, data_dir))


def drama_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and mean rating of Drama (1) and non-Drama (0) ratings."""
    return profiling.drama_mean(train_rows(spark, data_dir))


def user_mean_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with its user's mean rating rounded to an eighth."""
    return profiling.with_group_mean_bin(train_ratings(spark, data_dir), "user_id", out="user_mean_bin").select(
        "user_id", "movie_id", "rating", "ts", "user_mean_bin")


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training user: rows, mean rating, first and last ts, distinct movies."""
    return profiling.user_stats(train_ratings(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per user and calendar year of rating: how heavy raters and the use of half stars change."""
    return profiling.user_activity(valid_ratings(spark, data_dir))


def train_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users, movies and genre strings, and the mean rating of the training set."""
    return profiling.set_profile(train_rows(spark, data_dir))


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six training rows in the fixed total order, numbered 1 to 6."""
    order = profiling.ordered_rows(ROW_ORDER)
    first = train_rows(spark, data_dir).orderBy(*order).limit(6)
    # The window runs over at most six rows.
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *ENRICHED_COLUMNS)


def row_range(rows: DataFrame, first: int, last: int, name: str = "row-range") -> DataFrame:
    """Rows ``first`` to ``last`` (1-based, inclusive) of ``rows`` in ``ROW_ORDER``, with ``pos``.

    Rows are counted per user first (the order's leading key), so only the
    users whose rows overlap the range are sorted, in a range-partitioned
    sort; the users before them give the offset.
    """
    if last < first:
        return rows.limit(0).select(F.lit(0).cast("long").alias("pos"), *ENRICHED_COLUMNS)
    per_user = materialize(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), f"{name}-users")
    ranked_users = exact_rank(per_user, [F.col("user_id")], rank_col="_u", name=f"{name}-user-order")
    running = Window.partitionBy(F.floor(F.col("_u") / (1 << 20))).orderBy("_u").rowsBetween(Window.unboundedPreceding, 0)
    blocks = ranked_users.withColumn("_block", F.floor(F.col("_u") / (1 << 20)))
    block_sizes = {r["_block"]: r["s"] for r in blocks.groupBy("_block").agg(F.sum("n").alias("s")).collect()}
    block_offsets, acc = {}, 0
    for b in sorted(block_sizes):
        block_offsets[b] = acc
        acc += block_sizes[b]
    offsets = spark_offsets(rows.sparkSession, block_offsets)
    cum = (blocks.withColumn("_after", F.sum("n").over(running)).join(F.broadcast(offsets), "_block")
           .withColumn("_after", F.col("_after") + F.col("_offset")).withColumn("_before", F.col("_after") - F.col("n")))
    span = cum.filter((F.col("_before") < last) & (F.col("_after") >= first)).agg(
        F.min("user_id").alias("lo"), F.max("user_id").alias("hi"), F.min("_before").alias("skip")).first()
    if span is None or span["lo"] is None:
        return rows.limit(0).select(F.lit(0).cast("long").alias("pos"), *ENRICHED_COLUMNS)
    window_rows = rows.filter(F.col("user_id").between(span["lo"], span["hi"]))
    ranked = exact_rank(window_rows, profiling.ordered_rows(ROW_ORDER), rank_col="_r", name=f"{name}-rows")
    pos = F.col("_r") + F.lit(int(span["skip"]))
    return ranked.filter(pos.between(first, last)).select(pos.cast("long").alias("pos"), *ENRICHED_COLUMNS)


def spark_offsets(spark: SparkSession, offsets: dict[int, int]) -> DataFrame:
    return spark.createDataFrame([(int(k), int(v)) for k, v in offsets.items()] or [(0, 0)], "_block long, _offset long")


def rating_row_range(spark: SparkSession, data_dir: str, first: int = 2000001, last: int = 4000000) -> DataFrame:
    """Training rows ``first`` to ``last`` in the fixed total order, as used to process the set in chunks."""
    return row_range(train_rows(spark, data_dir), first, last)


def split_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating strata of the split: bounds, sizes, quotas and final validation counts."""
    return quality.split_strata(holdout(spark, data_dir).rows)


def returned_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout candidates returned to train because their user or movie had no other rating."""
    return quality.returned_candidates(holdout(spark, data_dir).rows)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct validation users and movies seen / unseen in train, before and after the return step."""
    return quality.key_coverage(holdout(spark, data_dir).rows)


# Reference SQL (DuckDB dialect) for the profiles, over views ``ratings`` and ``movies``.
_YEAR = ("CASE WHEN title IS NULL THEN NULL WHEN length(title) >= 5 THEN substr(title, length(title) - 4, 4) "
         "ELSE substr(title, 1, greatest(length(title) - 1, 0)) END")
USER_MEAN_HISTOGRAM_SQL = HOLDOUT_SPLIT_CTE + """
SELECT round_even(m * 8, 0) / 8 AS bin, count(*) AS users
FROM (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id) GROUP BY 1"""
MOVIE_MEAN_HISTOGRAM_SQL = HOLDOUT_SPLIT_CTE + """
SELECT round_even(m * 8, 0) / 8 AS bin, count(*) AS movies
FROM (SELECT movie_id, avg(rating) AS m FROM train GROUP BY movie_id) GROUP BY 1"""
YEAR_MEAN_HISTOGRAM_SQL = HOLDOUT_SPLIT_CTE + f"""
SELECT round_even(m * 8, 0) / 8 AS bin, count(*) AS years
FROM (SELECT {_YEAR} AS year, avg(rating) AS m FROM train GROUP BY 1) GROUP BY 1"""
GENRE_STATS_SQL = HOLDOUT_SPLIT_CTE + """
SELECT genre, count(*) AS n, avg(rating) AS mean_rating
FROM (SELECT rating, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre
      FROM train) GROUP BY genre"""
DRAMA_MEAN_SQL = HOLDOUT_SPLIT_CTE + """
SELECT CAST(coalesce(list_contains(string_split(genres, '|'), 'Drama'), false) AS INTEGER) AS drama,
       count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY 1"""
USER_MEAN_COLUMN_SQL = HOLDOUT_SPLIT_CTE + """
SELECT t.user_id, t.movie_id, t.rating, t.ts, round_even(u.m * 8, 0) / 8 AS user_mean_bin
FROM train t JOIN (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id) u ON t.user_id = u.user_id"""
USER_STATS_SQL = HOLDOUT_SPLIT_CTE + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT movie_id) AS movies FROM train GROUP BY user_id"""
USER_ACTIVITY_PROFILE_SQL = """
WITH valid AS (
  SELECT user_id, rating, CASE WHEN ts BETWEEN -62135596800 AND 253402300799
         THEN year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) END AS year
  FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT user_id, year, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share, avg(rating) AS mean_rating,
       count(*) FILTER (rating <> floor(rating)) AS half_stars FROM valid GROUP BY user_id, year"""
TRAIN_PROFILE_SQL = HOLDOUT_SPLIT_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT coalesce(genres, chr(0) || 'null')) AS n_genre_strings, avg(rating) AS mean_rating FROM train"""
PREVIEW_RATINGS_SQL = HOLDOUT_SPLIT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, ts NULLS FIRST, rating NULLS FIRST,
                                   title NULLS FIRST, genres NULLS FIRST) AS INTEGER) AS pos,
       user_id, movie_id, rating, ts, title, genres
FROM train ORDER BY pos LIMIT 6"""
SPLIT_STRATA_SQL = HOLDOUT_SPLIT_CTE + """
SELECT CAST(stratum AS INTEGER) AS stratum, min(rating) AS low, max(rating) AS high, count(*) AS n_rows,
       (count(*) + 9) // 10 AS candidates, sum(CASE WHEN split = 'validation' THEN 1 ELSE 0 END) AS validation
FROM holdout GROUP BY stratum"""
RETURNED_CANDIDATES_SQL = HOLDOUT_SPLIT_CTE + """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN NOT user_seen AND NOT movie_seen THEN 'both' WHEN NOT user_seen THEN 'user' ELSE 'movie' END AS reason
FROM holdout WHERE candidate AND split = 'train'"""
KEY_COVERAGE_SQL = HOLDOUT_SPLIT_CTE + """
, cov AS (
  SELECT 'before' AS stage, 'user' AS kind, user_id IN (SELECT user_id FROM holdout WHERE NOT candidate) AS in_train
  FROM (SELECT DISTINCT user_id FROM holdout WHERE candidate)
  UNION ALL
  SELECT 'before', 'movie', movie_id IN (SELECT movie_id FROM holdout WHERE NOT candidate)
  FROM (SELECT DISTINCT movie_id FROM holdout WHERE candidate)
  UNION ALL
  SELECT 'after', 'user', user_id IN (SELECT user_id FROM train) FROM (SELECT DISTINCT user_id FROM validation)
  UNION ALL
  SELECT 'after', 'movie', movie_id IN (SELECT movie_id FROM train) FROM (SELECT DISTINCT movie_id FROM validation)
)
SELECT stage, kind, in_train, count(*) AS keys FROM cov GROUP BY ALL"""
RATING_ROW_RANGE_SQL = HOLDOUT_SPLIT_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, ts NULLS FIRST, rating NULLS FIRST,
                                     title NULLS FIRST, genres NULLS FIRST) AS pos,
         user_id, movie_id, rating, ts, title, genres FROM train)
WHERE pos BETWEEN 2000001 AND 4000000"""
