"""Exact, reproducible stratified holdout with no unseen users or movies.

Strata are quantile intervals of the rating: the breaks are the distinct
values among the 0, 25, 50, 75 and 100% quantiles (linear interpolation at
position p*(n-1)), and a row's stratum is the number of interior breaks that
lie strictly below its rating.  In a stratum of n rows the first ceil(n/10)
rows in the order of an MD5 hash of the row's ids become candidates, so the
draw is reproducible and independent of partitioning.

Choosing "the first q rows of each stratum" exactly, without a per-stratum
``row_number`` (which would push a quarter of the table through one task):

1. one pass counts rows per (rating value, hash prefix) -- a small table,
   combined map-side; the exact quantile breaks and the stratum sizes follow
   from its per-value totals (valid ratings hold at most ten values);
2. running totals over that table locate, per stratum, the one prefix bucket
   that straddles the quota; buckets before it are wholly candidates and
   buckets after it are not;
3. only the rows of those boundary buckets, about one in 4,096, are ranked
   exactly, by a range-partitioned sort that spreads even a large group of
   repeated rows over many tasks.

Candidates whose user or movie never occurs among the non-candidates return
to train; membership is judged against the non-candidates before anything is
returned, so two candidates of the same unseen movie both return.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.columns import HOLDOUT_SEED, split_hash
from reelscore.operators.materialize import exact_rank, materialize

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
PREFIX = 3  # hex digits of the hash that name a bucket: 4,096 buckets per rating value


@dataclass(frozen=True)
class Strata:
    """Strata of a split: distinct breaks, interior breaks and per-stratum sizes and quotas."""

    breaks: tuple[float, ...]
    sizes: dict[int, int]
    quotas: dict[int, int]

    @property
    def interior(self) -> tuple[float, ...]:
        return self.breaks[1:-1]

    def stratum_of(self, rating: Column) -> Column:
        return reduce(lambda acc, b: acc + (rating > F.lit(b)).cast("int"), self.interior, F.lit(0))

    def stratum_of_value(self, value: float) -> int:
        return sum(1 for b in self.interior if value > b)


def candidate_quota(n: int, fraction_tenths: int = 1) -> int:
    """ceil(n * k / 10) in integers, free of floating-point error."""
    return (n * fraction_tenths + 9) // 10


def interpolated_quantiles(value_counts: list[tuple[float, int]], probs=QUANTILE_PROBS) -> list[float]:
    """Exact quantiles, linear interpolation at 0-based position p*(n-1), from sorted (value, count) pairs."""
    pairs = sorted(value_counts)
    n = sum(c for _, c in pairs)
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo_i, frac = int(pos // 1), pos - int(pos // 1)

        def at(i: int) -> float:
            seen = 0
            for v, c in pairs:
                seen += c
                if i < seen:
                    return v
            return pairs[-1][0]

        lo = at(lo_i)
        out.append(lo if frac == 0 else lo + frac * (at(lo_i + 1) - lo))
    return out


def bucket_counts(df: DataFrame, hash_col: str, rating: str) -> DataFrame:
    """One pass over the rows: counts per (rating value, hash prefix), combined map-side."""
    return df.groupBy(F.col(rating).alias("rating"), F.substring(F.col(hash_col), 1, PREFIX).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))


def strata_from_counts(counts: DataFrame) -> Strata:
    """Breaks, strata sizes and quotas from the per-(rating, bucket) counts (valid ratings hold ten values)."""
    rows = counts.groupBy("rating").agg(F.sum("n").alias("n")).collect()
    pairs = [(float(r["rating"]), int(r["n"])) for r in rows if r["rating"] is not None]
    if not pairs:
        return Strata(breaks=(), sizes={}, quotas={})
    breaks = tuple(sorted(set(interpolated_quantiles(pairs))))
    probe = Strata(breaks=breaks, sizes={}, quotas={})
    sizes: dict[int, int] = {}
    for v, c in pairs:
        s = probe.stratum_of_value(v)
        sizes[s] = sizes.get(s, 0) + c
    return Strata(breaks=breaks, sizes=sizes, quotas={s: candidate_quota(n) for s, n in sizes.items()})


def mark_candidates(df: DataFrame, hash_col: str, rating: str = "rating", prefix_col: str | None = None) -> tuple[DataFrame, Strata]:
    """Add ``stratum`` and ``candidate``: the first quota rows of each stratum by (hash, rating).

    ``prefix_col`` names a stored column with the hash's first ``PREFIX``
    digits, if there is one; the hash itself is then worked out for the rows
    of boundary buckets only.
    """
    spark = df.sparkSession
    counts = materialize(bucket_counts(df, prefix_col or hash_col, rating), "split-bucket-counts")
    strata = strata_from_counts(counts)
    if not strata.sizes:
        return df.withColumn("stratum", F.lit(0)).withColumn("candidate", F.lit(False)), strata

    per_bucket = (counts.filter(F.col("rating").isNotNull())
                  .withColumn("stratum", strata.stratum_of(F.col("rating")))
                  .groupBy("stratum", "bucket").agg(F.sum("n").alias("n")))
    running = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    quota_df = spark.createDataFrame([(int(s), int(q)) for s, q in strata.quotas.items()], "stratum int, quota long")
    # One straddling bucket per stratum, so at most four rows reach the driver.
    boundary = (per_bucket.withColumn("after", F.sum("n").over(running))
                .withColumn("before", F.col("after") - F.col("n"))
                .join(F.broadcast(quota_df), "stratum")
                .filter((F.col("before") < F.col("quota")) & (F.col("after") >= F.col("quota")))
                .select("stratum", "bucket", "before", "quota", "n").collect())

    def any_of(conds: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, conds, F.lit(False))

    keyed = (df.withColumn("stratum", strata.stratum_of(F.col(rating)))
             .withColumn("_bucket", F.substring(F.col(prefix_col or hash_col), 1, PREFIX)))
    before_boundary = any_of([(F.col("stratum") == b["stratum"]) & (F.col("_bucket") < b["bucket"]) for b in boundary])
    in_boundary = any_of([(F.col("stratum") == b["stratum"]) & (F.col("_bucket") == b["bucket"]) for b in boundary])
    settled = keyed.filter(~in_boundary).withColumn("candidate", before_boundary)

    need = {b["stratum"]: b["quota"] - b["before"] for b in boundary}
    edge = keyed.filter(in_boundary)
    order = [F.col(hash_col), F.col(rating)]
    ranked = exact_rank(edge, [F.col("stratum"), *order], rank_col="_rank", name="split-boundary")
    lower, take = 0, []
    for b in sorted(boundary, key=lambda r: r["stratum"]):
        take.append((F.col("stratum") == b["stratum"]) & (F.col("_rank") <= F.lit(lower + need[b["stratum"]])))
        lower += b["n"]
    decided = ranked.withColumn("candidate", any_of(take)).drop("_rank")
    return settled.unionByName(decided).drop("_bucket"), strata


def return_unseen(marked: DataFrame, user: str = "user_id", movie: str = "movie_id") -> DataFrame:
    """Flag candidates whose user or movie never occurs among the non-candidate rows.

    Adds ``user_seen``, ``movie_seen`` (null for non-candidates) and ``split``.
    """
    return kept_rows(marked).unionByName(judge_candidates(marked, user, movie))


def kept_rows(marked: DataFrame) -> DataFrame:
    """The rows that are no candidates, with the columns that ``judge_candidates`` adds; all of them train."""
    unknown = F.lit(None).cast("boolean")
    return marked.filter(~F.col("candidate")).withColumn("user_seen", unknown).withColumn("movie_seen", unknown).withColumn(
        "split", F.lit("train"))


def judge_candidates(marked: DataFrame, user: str = "user_id", movie: str = "movie_id") -> DataFrame:
    """The candidates, about a tenth of the rows, with ``user_seen``, ``movie_seen`` and ``split``.

    They are joined against the distinct keys of the other rows.  Those are
    written first: Spark splits the rows of a hot movie only when the other
    side of the join is a plain scan.
    """
    rest = marked.filter(~F.col("candidate"))
    seen_users = materialize(rest.select(user).distinct().withColumn("user_seen", F.lit(True)), "seen-users")
    seen_movies = materialize(rest.select(movie).distinct().withColumn("movie_seen", F.lit(True)), "seen-movies")
    cands = (marked.filter(F.col("candidate"))
             .join(seen_users, user, "left").join(seen_movies, movie, "left")
             .withColumn("user_seen", F.coalesce("user_seen", F.lit(False)))
             .withColumn("movie_seen", F.coalesce("movie_seen", F.lit(False))))
    return cands.withColumn(
        "split", F.when(F.col("user_seen") & F.col("movie_seen"), "validation").otherwise("train"))


def hash_rows(df: DataFrame, seed: str = HOLDOUT_SEED, hash_col: str = "_h") -> DataFrame:
    """Add the split hash of each row ('seed|user_id|movie_id|ts')."""
    return df.withColumn(hash_col, split_hash("user_id", "movie_id", "ts", seed=seed))
