"""Jobs from the raw tables to the train / validation split.

``holdout(spark, data_dir)`` runs validate -> stratified split -> return of
unseen candidates once per session and folder and hands the same tables to
every later job (profiles, features, models).  The ratings are written once,
four columns wide.  Title and genres are attached by the readers that need
them: enrichment keeps one row per rating, so that gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.columns import HOLDOUT_SEED
from reelscore.operators.cleaning import RATING_COLUMNS, clean_catalogue, enrich_ratings, validate_ratings
from reelscore.operators.materialize import materialize
from reelscore.operators.splitting import PREFIX, Strata, hash_rows, judge_candidates, kept_rows, mark_candidates
from reelscore.sources.tables import MOVIES, RATINGS, input_state, read_table

ENRICHED_COLUMNS = [*RATING_COLUMNS, "title", "genres"]


@dataclass(frozen=True)
class Holdout:
    """The marked rows of a split and its strata.

    ``rows`` holds every valid rating with stratum, candidate, user_seen,
    movie_seen and split ('train' or 'validation').  ``catalogue`` has title
    and genres of each movie; without one, ``rows`` holds them itself.
    """

    rows: DataFrame
    strata: Strata
    catalogue: DataFrame | None = None

    @property
    def enriched(self) -> DataFrame:
        """``rows`` with title and genres."""
        return self.rows if self.catalogue is None else self.rows.join(self.catalogue, "movie_id", "left")

    @property
    def movies(self) -> DataFrame:
        """Title and genres of each movie."""
        return clean_catalogue(self.rows) if self.catalogue is None else self.catalogue

    @property
    def train(self) -> DataFrame:
        return self.enriched.filter(F.col("split") == "train").select(*ENRICHED_COLUMNS)

    @property
    def validation(self) -> DataFrame:
        return self.enriched.filter(F.col("split") == "validation").select(*ENRICHED_COLUMNS)

    def ratings(self, split: str) -> DataFrame:
        """The ratings of 'train' or 'validation' alone, which takes no join."""
        return self.rows.filter(F.col("split") == split).select(*RATING_COLUMNS)


_MEMO: dict[tuple, object] = {}


def remember(spark: SparkSession, key: tuple, build):
    """Build a result once per session, key and state of the input; later calls reuse the materialized tables.

    ``key`` ends with the input folder; when a rating or catalogue file there is replaced, the result is built anew.
    """
    full = (spark.sparkContext.applicationId, *key, input_state(spark, key[-1]))
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ratings(read_table(spark, data_dir, RATINGS))[0]


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalogue, written once: joins to a plain scan can split the ratings of a hot movie."""
    return remember(spark, ("catalogue", data_dir), lambda: materialize(
        clean_catalogue(read_table(spark, data_dir, MOVIES)), "catalogue"))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_ratings(valid_ratings(spark, data_dir), catalogue(spark, data_dir))


def split_rows(df: DataFrame, seed: str = HOLDOUT_SEED, name: str = "holdout", catalogue: DataFrame | None = None) -> Holdout:
    """Split a rating frame: user_id, movie_id, rating, ts and any columns to carry along.

    The rows are written once, with the first digits of their hash, and the
    judged candidates a second time.  Readers of validation rows read the
    candidates alone.  ``catalogue`` (one row per movie) stays beside them.
    """
    digits = F.substring("_h", 1, PREFIX).alias("_digits")
    stored = materialize(hash_rows(df, seed=seed).select(*df.columns, digits), name)
    marked, strata = mark_candidates(hash_rows(stored, seed=seed), "_h", prefix_col="_digits")
    marked = marked.drop("_h", "_digits")
    rows = kept_rows(marked).unionByName(materialize(judge_candidates(marked), f"{name}-candidates"))
    return Holdout(rows=rows, strata=strata, catalogue=catalogue)


def holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """The outer holdout of ``data_dir``, built once per session."""
    return remember(spark, ("holdout", data_dir), lambda: split_rows(
        valid_ratings(spark, data_dir), catalogue=catalogue(spark, data_dir)))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout(spark, data_dir).train


def train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training ratings without title and genres."""
    return holdout(spark, data_dir).ratings("train")


# Reference SQL (DuckDB dialect) for the split, over views named ``ratings``
# and ``movies``.  It ranks with a plain per-stratum row_number, the simple
# form the Spark job avoids at scale; tests compare the two.


def split_ctes(source: str, seed: str, prefix: str = "") -> str:
    """CTEs splitting ``source`` (user_id, movie_id, rating, ts, title, genres) with hash seed ``seed``.

    Defines ``{prefix}holdout`` (rows with stratum, candidate, user_seen,
    movie_seen, split), ``{prefix}train`` and ``{prefix}validation``.
    """
    p = prefix
    return f"""
{p}breaks AS (
  SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS b FROM {source}
),
{p}interior AS (
  SELECT b FROM {p}breaks WHERE b > (SELECT min(b) FROM {p}breaks) AND b < (SELECT max(b) FROM {p}breaks)
),
{p}strat AS (
  SELECT e.*, (SELECT count(*) FROM {p}interior i WHERE i.b < e.rating) AS stratum,
         md5(concat_ws('|', '{seed}', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR), CAST(ts AS VARCHAR))) AS h
  FROM {source} e
),
{p}marked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, rating)
            <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS candidate
  FROM {p}strat
),
{p}seen_users AS (SELECT DISTINCT user_id FROM {p}marked WHERE NOT candidate),
{p}seen_movies AS (SELECT DISTINCT movie_id FROM {p}marked WHERE NOT candidate),
{p}holdout AS (
  SELECT m.user_id, m.movie_id, m.rating, m.ts, m.title, m.genres, m.stratum, m.candidate,
         CASE WHEN m.candidate THEN su.user_id IS NOT NULL END AS user_seen,
         CASE WHEN m.candidate THEN sm.movie_id IS NOT NULL END AS movie_seen,
         CASE WHEN m.candidate AND su.user_id IS NOT NULL AND sm.movie_id IS NOT NULL
              THEN 'validation' ELSE 'train' END AS split
  FROM {p}marked m
  LEFT JOIN {p}seen_users su ON m.user_id = su.user_id
  LEFT JOIN {p}seen_movies sm ON m.movie_id = sm.movie_id
),
{p}train AS (SELECT user_id, movie_id, rating, ts, title, genres FROM {p}holdout WHERE split = 'train'),
{p}validation AS (SELECT user_id, movie_id, rating, ts, title, genres FROM {p}holdout WHERE split = 'validation')
"""


HOLDOUT_SPLIT_CTE = """
WITH valid AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
catalogue AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id ORDER BY title, genres IS NULL, genres) AS rn
    FROM movies) WHERE rn = 1
),
enriched AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts, c.title, c.genres
  FROM valid v LEFT JOIN catalogue c ON v.movie_id = c.movie_id
),""" + split_ctes("enriched", "1")

HOLDOUT_SPLIT_SQL = HOLDOUT_SPLIT_CTE + """
SELECT user_id, movie_id, rating, ts, title, genres, split FROM holdout
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid enriched rating with split 'train' or 'validation'."""
    return holdout(spark, data_dir).enriched.select(*ENRICHED_COLUMNS, "split")
