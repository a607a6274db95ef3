"""Operational reports: load quality, catalogue browsing and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.columns import title_year
from reelscore.operators import quality
from reelscore.plans.holdout import catalogue, valid_ratings
from reelscore.sources.tables import MOVIES, RATINGS, read_table

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
# percentile_approx's rank error is at most n / accuracy; 10,000 keeps it ten times
# inside the 0.001 * n a break may be off by.
BREAKS_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.  Spark turns 0.01 into 2^14
# registers, a standard error of about 0.8%, so 2% is about 2.5 errors away
# (roughly 99% of runs); small counts are in the exact linear-counting range.
DISTINCT_RSD = 0.01


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect of the rating log, one row per check."""
    return quality.rating_quality_report(read_table(spark, data_dir, RATINGS), read_table(spark, data_dir, MOVIES))


def movie_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect of the movie catalogue, one row per check."""
    return quality.movie_quality_report(read_table(spark, data_dir, MOVIES))


def movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie: title, release year, valid ratings and their mean."""
    per_movie = valid_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    return (catalogue(spark, data_dir).join(per_movie, "movie_id", "left")
            .select("movie_id", "title", title_year("title").alias("year"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_rating"))


def approx_rating_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0/25/50/75/100% rating quantiles for the split; the ends are exact."""
    ratings = valid_ratings(spark, data_dir)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    row = ratings.agg(F.percentile_approx("rating", probs, BREAKS_ACCURACY).alias("q"),
                      F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    pairs = [F.struct(F.lit(p).alias("p"),
                      (F.col("lo") if p == 0.0 else F.col("hi") if p == 1.0 else F.col("q")[i]).alias("value"))
             for i, p in enumerate(QUANTILE_PROBS)]
    return row.select(F.explode(F.array(*pairs)).alias("b")).select("b.p", "b.value")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users, movies and (user, movie) pairs of the valid ratings."""
    ratings = valid_ratings(spark, data_dir)
    return ratings.agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
        F.approx_count_distinct("movie_id", DISTINCT_RSD).alias("movies"),
        F.approx_count_distinct(F.xxhash64("user_id", "movie_id"), DISTINCT_RSD).alias("pairs"))


# Reference SQL (DuckDB dialect) over views ``ratings`` and ``movies``.
MOVIE_SUMMARY_SQL = """
WITH catalogue AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id ORDER BY title, genres IS NULL, genres) AS rn
    FROM movies) WHERE rn = 1
),
per_movie AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY movie_id
)
SELECT c.movie_id, c.title,
       CASE WHEN title IS NULL THEN NULL WHEN length(title) >= 5 THEN substr(title, length(title) - 4, 4)
            ELSE substr(title, 1, greatest(length(title) - 1, 0)) END AS year,
       coalesce(p.n, 0) AS n, p.mean_rating
FROM catalogue c LEFT JOIN per_movie p ON c.movie_id = p.movie_id"""
MOVIE_QUALITY_REPORT_SQL = """
SELECT 'repeat row' AS "check", (SELECT count(*) FROM movies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS n
UNION ALL SELECT 'conflicting id', count(*) FROM (
  SELECT movie_id FROM movies GROUP BY movie_id HAVING count(DISTINCT (title, genres)) > 1)
UNION ALL SELECT 'no year', count(*) FROM movies WHERE NOT coalesce(regexp_matches(title, '\\([0-9]{4}\\)$'), false)
UNION ALL SELECT 'null genres', count(*) FROM movies WHERE genres IS NULL
UNION ALL SELECT 'empty genres', count(*) FROM movies WHERE genres = ''
UNION ALL SELECT 'unknown genre token', count(*) FROM movies WHERE genres IS NOT NULL AND len(list_filter(
  string_split(genres, '|'), lambda t: t NOT IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime',
  'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'IMAX', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
  'Thriller', 'War', 'Western', '(no genres listed)'))) > 0"""
