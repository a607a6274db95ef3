"""Data-quality reports and holdout checks.

Each report is a union of one-row aggregates, planned lazily and run as one
job, so a load can be judged before modelling.  "Late" ratings need the stored order of the log;
it is taken from each Parquet row's file and row index, and the running
maximum per user is computed in two levels (inside bounded chunks, then over
chunk maxima) so that one very active user is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.columns import NO_GENRES, genre_tokens, is_valid_rating

# The standard genre names of the catalogue, exact and case-sensitive.
STANDARD_GENRES = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western", NO_GENRES,
)

LATE_CHUNK_ROWS = 1 << 20


def _checks(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union of one-row counts ``(check, n)``; every branch is a lazy aggregate, so they run as one job."""
    out = None
    for name, counted in parts:
        row = counted.select(F.lit(name).alias("check"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        out = row if out is None else out.unionByName(row)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _sum(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.sum(cond.cast("long")).alias("n"))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` (part number, then path) and ``_row`` (row index within the file): the log's stored order."""
    path = F.col("_metadata.file_path")
    part = F.lpad(F.regexp_extract(path, r"part-([0-9]+)[^/]*$", 1), 19, "0")  # digits of one width sort like numbers
    return df.select("*", F.struct(part.alias("part"), path.alias("path")).alias("_file"), F.col("_metadata.row_index").alias("_row"))


def late_rows(ordered: DataFrame, key: str = "user_id", ts: str = "ts") -> DataFrame:
    """Rows whose ts is below the largest ts of earlier rows of the same key (null ts skipped).

    ``ordered`` carries ``_file`` and ``_row``.  The running maximum is built
    from bounded chunks of the stored order: within a chunk a window sees at
    most ``LATE_CHUNK_ROWS`` rows of one key, and the maxima of earlier
    chunks come from a small per-(key, chunk) table.
    """
    rows = ordered.filter(F.col(ts).isNotNull()).withColumn("_chunk", F.floor(F.col("_row") / LATE_CHUNK_ROWS))
    part = [key, "_file", "_chunk"]
    inside = Window.partitionBy(*part).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_chunk", F.max(ts).over(inside))
    chunk_max = rows.groupBy(*part).agg(F.max(ts).alias("_chunk_max"))
    earlier = Window.partitionBy(key).orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prev = chunk_max.withColumn("_prev_chunks", F.max("_chunk_max").over(earlier)).drop("_chunk_max")
    joined = rows.join(chunk_prev, part, "left")
    prior = F.greatest(F.col("_prev_in_chunk"), F.col("_prev_chunks"))
    return joined.filter(F.col(ts) < prior)


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of rating-log defects: null rating, off scale, null ts, unknown movie, repeats, re-rated, late."""
    base = ratings.select("user_id", "movie_id", "rating", "ts")
    known = movies.select("movie_id").distinct()
    per_movie = base.groupBy("movie_id").agg(F.count("*").alias("rows"))
    def beyond_first(*cols: str) -> DataFrame:
        # rows minus distinct values; the struct keeps nulls as ordinary, equal values
        return base.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).alias("n"))

    return _checks([
        ("null rating", _sum(base, F.col("rating").isNull())),
        ("off scale", _sum(base, F.col("rating").isNotNull() & ~is_valid_rating("rating"))),
        ("null ts", _sum(base, F.col("ts").isNull())),
        ("unknown movie", per_movie.join(known, "movie_id", "left_anti").agg(F.sum("rows").alias("n"))),
        ("repeat row", beyond_first("user_id", "movie_id", "rating", "ts")),
        ("re-rated", beyond_first("user_id", "movie_id")),
        ("late", _count(late_rows(with_stored_order(ratings)))),
    ])


def movie_quality_report(movies: DataFrame) -> DataFrame:
    """Counts of catalogue defects: repeats, conflicting ids, no year, null/empty genres, unknown tokens."""
    base = movies.select("movie_id", "title", "genres")
    tokens = genre_tokens("genres")
    unknown_token = F.coalesce(F.exists(tokens, lambda t: ~t.isin(*STANDARD_GENRES)), F.lit(False))
    repeats = base.agg((F.count(F.lit(1)) - F.count_distinct(F.struct("movie_id", "title", "genres"))).alias("n"))
    conflicting = _count(base.groupBy("movie_id").agg(F.count_distinct(F.struct("title", "genres")).alias("v"))
                         .filter(F.col("v") > 1))
    return _checks([
        ("repeat row", repeats),
        ("conflicting id", conflicting),
        ("no year", _sum(base, ~F.coalesce(F.col("title").rlike(r"\([0-9]{4}\)\z"), F.lit(False)))),
        ("null genres", _sum(base, F.col("genres").isNull())),
        ("empty genres", _sum(base, F.col("genres") == "")),
        ("unknown genre token", _sum(base, unknown_token)),
    ])


def key_coverage(rows: DataFrame) -> DataFrame:
    """Distinct held-out ids that do / do not occur on the training side, before and after the return step.

    ``rows`` are the marked rows of a split (candidate, split).  One
    aggregation per kind reduces the table to one row per id with four
    membership flags; the counts come from that per-id table.
    """
    flags = [
        F.max(F.col("candidate").cast("int")).alias("held_before"),
        F.max((~F.col("candidate")).cast("int")).alias("train_before"),
        F.max((F.col("split") == "validation").cast("int")).alias("held_after"),
        F.max((F.col("split") == "train").cast("int")).alias("train_after"),
    ]
    parts = []
    for kind, key in (("user", "user_id"), ("movie", "movie_id")):
        per_id = rows.groupBy(key).agg(*flags)
        for stage in ("before", "after"):
            parts.append(per_id.filter(F.col(f"held_{stage}") == 1)
                         .groupBy((F.col(f"train_{stage}") == 1).alias("in_train"))
                         .agg(F.count(F.lit(1)).alias("keys"))
                         .select(F.lit(stage).alias("stage"), F.lit(kind).alias("kind"), "in_train", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_strata(rows: DataFrame) -> DataFrame:
    """Per stratum: rating bounds, size, candidate quota ceil(n/10) and final validation count."""
    return (rows.groupBy("stratum").agg(
        F.min("rating").alias("low"), F.max("rating").alias("high"), F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("split") == "validation").cast("long")).alias("validation"))
        .select(F.col("stratum").cast("int").alias("stratum"), "low", "high", "n_rows",
                F.expr("(n_rows + 9) div 10").cast("long").alias("candidates"), "validation"))


def returned_candidates(rows: DataFrame) -> DataFrame:
    """Candidates moved back to train, with the reason: 'user', 'movie' or 'both' unseen."""
    reason = (F.when(~F.col("user_seen") & ~F.col("movie_seen"), "both")
              .when(~F.col("user_seen"), "user").otherwise("movie"))
    return (rows.filter(F.col("candidate") & (F.col("split") == "train"))
            .select("user_id", "movie_id", "rating", "ts", reason.alias("reason")))
