"""Using and maintaining the final model: scoring uploads, honest tuning, refits on new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.columns import RATING_SCALE, utc_year
from reelscore.operators.backtesting import backtest
from reelscore.operators.cleaning import RATING_COLUMNS
from reelscore.operators.effects import LAMBDA_GRID, fit_effects, with_model_keys
from reelscore.operators.snapshots import save_table, tables_dir
from reelscore.plans.holdout import catalogue, enriched, holdout, remember, split_rows
from reelscore.plans.models import best_slot, evaluation, saved_model, score_rows, score_with_model, sweep_rmse
from reelscore.sources.lines import parse_rating_lines
from reelscore.sources.tables import RATING_LINES, read_table

INNER_SEED = "2"


def score_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score parsed upload lines with the saved final model; unknown users or movies stay unscored."""
    parsed, _ = parse_rating_lines(read_table(spark, data_dir, RATING_LINES))
    rows = with_model_keys(parsed.join(catalogue(spark, data_dir), "movie_id", "left"))
    return score_with_model(saved_model(spark, data_dir), rows).select(
        "file", "line_no", "user_id", "movie_id", "rating", "prediction")


def inner_split_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick lambda on an inner split of train, fit all of train with it, report the outer validation RMSE."""
    def build():
        outer = holdout(spark, data_dir)
        inner = split_rows(outer.ratings("train"), seed=INNER_SEED, name="inner-holdout", catalogue=outer.catalogue)
        inner_fit = fit_effects(inner.ratings("train"), LAMBDA_GRID, name="inner-effects", movies=inner.movies)
        sweep = sweep_rmse(score_rows(inner_fit, inner.ratings("validation")), LAMBDA_GRID)
        lam = LAMBDA_GRID[best_slot(sweep)]
        inner_rmse = dict(sweep)[lam]
        # The outer evaluation has fitted all of train at every lambda already.
        rmse = dict(evaluation(spark, data_dir).sweep)[lam]
        return spark.createDataFrame([(lam, inner_rmse, rmse)], "lam double, inner_rmse double, rmse double")
    return remember(spark, ("inner_split_tuning", data_dir), build)


def effect_model_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the final model on train plus newly uploaded valid ratings, at the chosen lambda.

    The offsets form one ordered chain over all rows, so appended rows change
    every stage; the refresh refits the chain over the union (one pass per
    stage, like the original fit) and writes the new tables as the next
    version of the table ``effects``.
    """
    ev = evaluation(spark, data_dir)
    parsed, _ = parse_rating_lines(read_table(spark, data_dir, RATING_LINES))
    new_rows = parsed.filter(F.col("rating").isin(*RATING_SCALE)).select(*RATING_COLUMNS)
    combined = holdout(spark, data_dir).ratings("train").unionByName(new_rows)
    refit = fit_effects(combined, (ev.best_lambda,), name="refresh", movies=catalogue(spark, data_dir))
    return save_table(refit.tables(0), f"{tables_dir(spark, 'model-refresh', data_dir, out_dir)}/effects")


def _score_new_ratings_sql() -> str:
    from reelscore.plans.ingest import PARSE_RATING_LINES_SQL
    from reelscore.plans.models import DRAMA_SQL, EFFECTS_SWEEP_CTE, YEAR_SQL
    return EFFECTS_SWEEP_CTE + f""",
parsed AS ({PARSE_RATING_LINES_SQL}),
keyed AS (SELECT p.file, p.line_no, p.user_id, p.movie_id, p.rating, {YEAR_SQL} AS year, {DRAMA_SQL} AS drama
          FROM parsed p LEFT JOIN catalogue c ON p.movie_id = c.movie_id)
SELECT k.file, k.line_no, k.user_id, k.movie_id, k.rating, mu + b_i + b_u + b_y + b_d AS prediction
FROM keyed k CROSS JOIN mu CROSS JOIN best
LEFT JOIN bi ON bi.lam = best.lam AND bi.movie_id = k.movie_id
LEFT JOIN bu ON bu.lam = best.lam AND bu.user_id = k.user_id
LEFT JOIN byr ON byr.lam = best.lam AND byr.year IS NOT DISTINCT FROM k.year
LEFT JOIN bd ON bd.lam = best.lam AND bd.drama = k.drama"""


# Reference SQL (DuckDB dialect): upload lines scored with the offsets at the best lambda.
SCORE_NEW_RATINGS_SQL = _score_new_ratings_sql()


def _effect_model_refresh_sql() -> str:
    from reelscore.plans.ingest import PARSE_RATING_LINES_SQL
    from reelscore.plans.models import DRAMA_SQL, EFFECTS_SWEEP_CTE, YEAR_SQL
    return EFFECTS_SWEEP_CTE + f""",
parsed AS ({PARSE_RATING_LINES_SQL}),
new_rows AS (SELECT p.user_id, p.movie_id, p.rating, c.title, c.genres
             FROM parsed p LEFT JOIN catalogue c ON p.movie_id = c.movie_id
             WHERE p.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
rt AS (SELECT user_id, movie_id, rating, {YEAR_SQL} AS year, {DRAMA_SQL} AS drama FROM (
         SELECT user_id, movie_id, rating, title, genres FROM train UNION ALL SELECT * FROM new_rows)),
rmu AS (SELECT avg(rating) AS mu, count(*) AS n FROM rt),
rbi AS (SELECT movie_id, sum(rating - mu) / (count(*) + best.lam) AS b_i, count(*) AS n
        FROM rt CROSS JOIN rmu CROSS JOIN best GROUP BY movie_id, mu, best.lam),
rbu AS (SELECT rt.user_id, sum(rating - mu - b_i) / (count(*) + best.lam) AS b_u, count(*) AS n
        FROM rt JOIN rbi ON rt.movie_id = rbi.movie_id CROSS JOIN rmu CROSS JOIN best GROUP BY rt.user_id, best.lam),
rby AS (SELECT rt.year, sum(rating - mu - b_i - b_u) / (count(*) + best.lam) AS b_y, count(*) AS n
        FROM rt JOIN rbi ON rt.movie_id = rbi.movie_id JOIN rbu ON rt.user_id = rbu.user_id
        CROSS JOIN rmu CROSS JOIN best GROUP BY rt.year, best.lam),
rbd AS (SELECT rt.drama, sum(rating - mu - b_i - b_u - b_y) / (count(*) + best.lam) AS b_d, count(*) AS n
        FROM rt JOIN rbi ON rt.movie_id = rbi.movie_id JOIN rbu ON rt.user_id = rbu.user_id
        JOIN rby ON rby.year IS NOT DISTINCT FROM rt.year CROSS JOIN rmu CROSS JOIN best GROUP BY rt.drama, best.lam)
SELECT 'mean' AS stage, CAST(NULL AS VARCHAR) AS key, n, mu AS effect FROM rmu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), n, b_i FROM rbi
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, b_u FROM rbu
UNION ALL SELECT 'year', year, n, b_y FROM rby
UNION ALL SELECT 'drama', CAST(drama AS VARCHAR), n, b_d FROM rbd"""


# Reference SQL (DuckDB dialect): the offsets refitted on train plus the valid uploaded ratings.
EFFECT_MODEL_REFRESH_SQL = _effect_model_refresh_sql()


def _inner_split_tuning_sql() -> str:
    from reelscore.plans.holdout import HOLDOUT_SPLIT_CTE, split_ctes
    from reelscore.plans.models import effects_ctes
    return (HOLDOUT_SPLIT_CTE + "," + split_ctes("train", INNER_SEED, "inner_") + ","
            + effects_ctes("inner_train", "inner_validation", "i_") + "," + effects_ctes("train", "validation", "o_")
            + """
SELECT b.lam, b.rmse AS inner_rmse, s.rmse FROM i_best b JOIN o_sweep s ON s.lam = b.lam""")


# Reference SQL (DuckDB dialect): lambda chosen on an inner split of train, error on the outer validation.
INNER_SPLIT_TUNING_SQL = _inner_split_tuning_sql()


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the final model would have done in use: fitted before each calendar year, scored on that year's ratings."""
    rows = with_model_keys(enriched(spark, data_dir)).select(
        "user_id", "movie_id", "rating", utc_year("ts").alias("rating_year"), "year", "drama")
    return backtest(rows, evaluation(spark, data_dir).best_lambda)


def _backtest_by_year_sql() -> str:
    from reelscore.plans.models import DRAMA_SQL, EFFECTS_SWEEP_CTE, YEAR_SQL
    return EFFECTS_SWEEP_CTE + f""",
dated AS (SELECT user_id, movie_id, rating, {YEAR_SQL} AS year, {DRAMA_SQL} AS drama,
                 year(make_timestamp(ts * 1000000)) AS ry
          FROM enriched WHERE ts BETWEEN -62135596800 AND 253402300799),
cut AS (SELECT DISTINCT ry AS y FROM dated WHERE ry > (SELECT min(ry) FROM dated)),
past AS (SELECT c.y, d.* FROM cut c JOIN dated d ON d.ry < c.y),
pmu AS (SELECT y, avg(rating) AS m, count(*) AS n FROM past GROUP BY y),
pbi AS (SELECT y, movie_id, sum(rating - m) / (count(*) + any_value(lam)) AS b_i
        FROM past JOIN pmu USING (y) CROSS JOIN best GROUP BY y, movie_id),
pbu AS (SELECT y, user_id, sum(rating - m - b_i) / (count(*) + any_value(lam)) AS b_u
        FROM past JOIN pmu USING (y) JOIN pbi USING (y, movie_id) CROSS JOIN best GROUP BY y, user_id),
left_over AS (SELECT y, year, drama, rating - m - b_i - b_u AS rest
              FROM past JOIN pmu USING (y) JOIN pbi USING (y, movie_id) JOIN pbu USING (y, user_id)),
pby AS (SELECT y, year, sum(rest) / (count(*) + any_value(lam)) AS b_y FROM left_over CROSS JOIN best GROUP BY y, year),
pbd AS (SELECT l.y, drama, sum(rest - b_y) / (count(*) + any_value(lam)) AS b_d
        FROM left_over l JOIN pby ON pby.y = l.y AND pby.year IS NOT DISTINCT FROM l.year CROSS JOIN best GROUP BY l.y, drama),
tested AS (
  SELECT d.ry, pmu.n, m, rating, m + b_i + b_u + b_y + b_d AS p
  FROM dated d JOIN pmu ON pmu.y = d.ry
  LEFT JOIN pbi ON pbi.y = d.ry AND pbi.movie_id = d.movie_id LEFT JOIN pbu ON pbu.y = d.ry AND pbu.user_id = d.user_id
  LEFT JOIN pby ON pby.y = d.ry AND pby.year IS NOT DISTINCT FROM d.year LEFT JOIN pbd ON pbd.y = d.ry AND pbd.drama = d.drama)
SELECT CAST(ry AS INTEGER) AS rating_year, any_value(n) AS train_rows, count(*) AS test_rows, count(p) AS scored_rows,
       sqrt(avg(power(rating - p, 2))) AS rmse, sqrt(avg(power(rating - m, 2)) FILTER (p IS NOT NULL)) AS mean_rmse
FROM tested GROUP BY ry"""


# Reference SQL (DuckDB dialect): a separate fit for every year.
BACKTEST_BY_YEAR_SQL = _backtest_by_year_sql()
