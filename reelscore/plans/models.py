"""Model jobs: fit on train, score validation, compare predictors by RMSE.

All effect models share one fit (``EffectsFit`` over the 21-value lambda
grid); slot 0 of that fit is the unshrunk chain of nested models.  One pass
over the validation rows finds the best lambda; the rows are then written to
the work folder with the few predictions that the queries below aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.columns import genre_tokens, round_to_grid
from reelscore.operators.effects import LAMBDA_GRID, STAGE_KEYS, EffectsFit, fit_effects
from reelscore.operators.evaluation import LinearFit, fit_nested_least_squares, rmse_expr
from reelscore.operators.materialize import materialize
from reelscore.operators.snapshots import read_current, save_table, tables_dir
from reelscore.plans.holdout import HOLDOUT_SPLIT_CTE, Holdout, catalogue, holdout, remember
from reelscore.sources.tables import input_state

LEADERBOARD = (
    (1, "Global Average", "global"),
    (2, "LM with movie effect", "lm_movie"),
    (3, "LM with movie and user effect", "lm_movie_user"),
    (4, "Movie Effect Model", "movie"),
    (5, "Movie & User Effect Model", "user"),
    (6, "Movie, User & Year Effect Model", "year"),
    (7, "Movie, User, Year and Drama Effect Model", "drama"),
    (8, "Regularized Model", "regularized"),
    (9, "Final Model", "rounded"),
)


@dataclass(frozen=True)
class Evaluation:
    """A fitted suite and its scored validation rows.

    ``scored`` holds user_id, movie_id, rating, ts, the nested unshrunk
    predictions (p_movie, p_user, p_year, p_drama) and the final model's
    ``prediction``; ``sweep`` the error for every lambda.
    """

    fit: EffectsFit
    lm_movie: LinearFit
    lm_movie_user: LinearFit
    scored: DataFrame
    sweep: tuple[tuple[float, float | None], ...]

    @property
    def best_slot(self) -> int:
        return best_slot(self.sweep)

    @property
    def best_lambda(self) -> float:
        return self.fit.lams[self.best_slot]

    def prediction_columns(self) -> dict:
        final = F.col("prediction")
        return {"global": F.lit(self.fit.mu),
                "lm_movie": self.lm_movie.prediction(),
                "lm_movie_user": self.lm_movie_user.prediction(),
                "movie": F.col("p_movie"), "user": F.col("p_user"), "year": F.col("p_year"),
                "drama": F.col("p_drama"),
                "regularized": final,
                "rounded": round_to_grid(final, 2)}


def best_slot(sweep) -> int:
    """Index of the smallest non-null RMSE; the smallest lambda wins a tie."""
    scored = [(rmse, lam, i) for i, (lam, rmse) in enumerate(sweep) if rmse is not None]
    if not scored:
        raise ValueError("every lambda gave a null RMSE")
    return min(scored)[2]


def score_rows(fit: EffectsFit, rows: DataFrame) -> DataFrame:
    """Rows with the nested predictions at slot 0 and the full prediction for every lambda."""
    prefix = fit.prefix_predictions(0)
    return fit.attach(rows).select(
        "user_id", "movie_id", "rating", "ts",
        prefix["movie"].alias("p_movie"), prefix["user"].alias("p_user"), prefix["year"].alias("p_year"),
        fit.all_predictions().alias("pred"))


def sweep_rmse(scored: DataFrame, lams: tuple[float, ...]) -> tuple[tuple[float, float | None], ...]:
    """(lambda, validation RMSE) for every slot of ``pred``, in one aggregation."""
    unknown = F.array_repeat(F.lit(None).cast("double"), len(lams))
    slots = scored.select("rating", F.posexplode(F.coalesce("pred", unknown)).alias("slot", "p"))
    errors = dict(slots.groupBy("slot").agg(rmse_expr(F.col("rating"), F.col("p"))).collect())
    return tuple((lam, errors.get(k)) for k, lam in enumerate(lams))


def evaluate_holdout(split: Holdout, lams: tuple[float, ...] = LAMBDA_GRID, name: str = "models") -> Evaluation:
    """Fit every model on ``split.train``, choose lambda on ``split.validation`` and score it."""
    train = split.ratings("train")
    fit = fit_effects(train, lams, name=f"{name}-effects", movies=split.movies)
    lm_movie, lm_movie_user = fit_nested_least_squares(train, "rating", [["movie_id"], ["movie_id", "user_id"]])
    rows = score_rows(fit, split.ratings("validation"))
    sweep = sweep_rmse(rows, lams)
    scored = rows.select("user_id", "movie_id", "rating", "ts", "p_movie", "p_user", "p_year", F.col("pred")[0].alias("p_drama"),
                         F.col("pred")[best_slot(sweep)].alias("prediction"))
    return Evaluation(fit=fit, lm_movie=lm_movie, lm_movie_user=lm_movie_user, scored=materialize(scored, f"{name}-scored"), sweep=sweep)


def evaluation(spark: SparkSession, data_dir: str) -> Evaluation:
    """The model suite of ``data_dir``'s outer holdout, built once per session."""
    return remember(spark, ("evaluation", data_dir), lambda: evaluate_holdout(holdout(spark, data_dir)))


def _score(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    ev = evaluation(spark, data_dir)
    pred = ev.prediction_columns()[which]
    return ev.scored.agg(rmse_expr(F.col("rating"), pred).alias("rmse"), F.count(F.lit(1)).alias("n"))


def model_global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the mean training rating for every validation rating."""
    return _score(spark, data_dir, "global")


def model_lm_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a least-squares line of rating on the movie id taken as a number."""
    return _score(spark, data_dir, "lm_movie")


def model_lm_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a least-squares plane of rating on movie id and user id taken as numbers."""
    return _score(spark, data_dir, "lm_movie_user")


def model_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of mean + per-movie offset (no shrinkage)."""
    return _score(spark, data_dir, "movie")


def model_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of mean + movie + user offsets fitted one after the other."""
    return _score(spark, data_dir, "user")


def model_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE after adding a release-year offset."""
    return _score(spark, data_dir, "year")


def model_drama_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE after adding a Drama / non-Drama offset."""
    return _score(spark, data_dir, "drama")


def model_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the shrunken four-offset model at the best lambda."""
    return _score(spark, data_dir, "regularized")


def model_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE after rounding the final predictions to the nearest half star (ties to even)."""
    return _score(spark, data_dir, "rounded")


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the four-offset model for each lambda 0, 0.5, ..., 10."""
    return spark.createDataFrame(list(evaluation(spark, data_dir).sweep), "lam double, rmse double")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lambda with the smallest non-null RMSE of the sweep; ties go to the smaller lambda."""
    return lambda_sweep(spark, data_dir).filter(F.col("rmse").isNotNull()).orderBy("rmse", "lam").limit(1)


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four shrunken offset tables at the best lambda, plus the 'mean' row; kept as the saved model."""
    return save_model(spark, data_dir).drop("lam")


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{tables_dir(spark, 'final-model', data_dir)}/{input_state(spark, data_dir)}"


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the final model: (stage, key, n, effect, lam), the mean among the stages."""
    ev = evaluation(spark, data_dir)
    return save_table(ev.fit.tables(ev.best_slot).withColumn("lam", F.lit(ev.best_lambda)), _model_dir(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model saved for the tables as they are now; fitted and saved first where there is none."""
    try:
        return read_current(spark, _model_dir(spark, data_dir))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return save_model(spark, data_dir)


def score_with_model(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with movie_id, user_id, year and drama) and their ``prediction``; null if any offset is missing."""
    prediction = F.lit(model.filter("stage = 'mean'").first()["effect"])
    for stage, key in STAGE_KEYS.items():
        offsets = model.filter(F.col("stage") == stage).select(
            F.col("key").cast(rows.schema[key].dataType).alias("_key"), F.col("effect").alias(f"_{stage}"))
        same = F.col(key).eqNullSafe(F.col("_key")) if stage == "year" else F.col(key) == F.col("_key")
        rows = rows.join(offsets, same, "left").drop("_key")
        prediction = prediction + F.col(f"_{stage}")
    return rows.withColumn("prediction", prediction).drop(*[f"_{stage}" for stage in STAGE_KEYS])


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation rating scored with the final shrunken model (null when an offset is missing)."""
    ev = evaluation(spark, data_dir)
    return ev.scored.select("user_id", "movie_id", "rating", "ts", "prediction")


def model_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the final model errs: by rating given, by genre, and by how often movie and user were rated in train."""
    ev = evaluation(spark, data_dir)

    def magnitude(n: str) -> Column:  # the largest power of ten not above n, as text
        return F.concat(F.lit("1"), F.repeat(F.lit("0"), F.length(F.col(n).cast("string")) - 1))

    def part(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("slice"), value.alias("value"))

    rows = (predict_ratings(spark, data_dir).join(catalogue(spark, data_dir), "movie_id", "left")
            .join(ev.fit.movie.select("movie_id", F.col("n").alias("movie_n")), "movie_id", "left")
            .join(ev.fit.user.select("user_id", F.col("n").alias("user_n")), "user_id", "left"))
    tokens = F.coalesce(genre_tokens("genres"), F.array(F.lit(None).cast("string")))
    parts = F.concat(F.array(part("rating", F.format_string("%.1f", "rating")), part("movie", magnitude("movie_n")),
                             part("user", magnitude("user_n"))), F.transform(tokens, lambda t: part("genre", t)))
    return (rows.select("rating", "prediction", F.explode(parts).alias("p")).groupBy("p.slice", "p.value")
            .agg(F.count("*").alias("n"), rmse_expr(F.col("rating"), F.col("prediction")).alias("rmse"),
                 F.avg(F.col("prediction") - F.col("rating")).alias("bias")))


def model_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nine compared predictors with their validation RMSE, in fixed order; writes ``leaderboard``."""
    ev = evaluation(spark, data_dir)
    preds = ev.prediction_columns()
    wide = ev.scored.agg(*[rmse_expr(F.col("rating"), preds[key]).alias(key) for _, _, key in LEADERBOARD])
    rows = ", ".join(f"{step}, '{method}', {key}" for step, method, key in LEADERBOARD)
    return save_table(wide.selectExpr(f"stack({len(LEADERBOARD)}, {rows}) AS (step, method, rmse)"),
                      f"{tables_dir(spark, 'leaderboard', data_dir, out_dir)}/leaderboard")


# Reference SQL (DuckDB dialect) over views ``ratings`` and ``movies``: the
# effects chain refitted independently for every lambda of the grid, the
# plain way (one group-by per stage and lambda).  Tests compare it with the
# single-pass array fit above.
YEAR_SQL = ("CASE WHEN title IS NULL THEN NULL WHEN length(title) >= 5 THEN substr(title, length(title) - 4, 4) "
            "ELSE substr(title, 1, greatest(length(title) - 1, 0)) END")
DRAMA_SQL = "CAST(coalesce(list_contains(string_split(genres, '|'), 'Drama'), false) AS INTEGER)"



def effects_ctes(train: str, validation: str, prefix: str = "") -> str:
    """CTEs fitting the offset chain on ``train`` for every lambda of the grid and scoring ``validation``.

    Defines ``{prefix}pred`` (validation rows with every model's prediction
    per lambda), ``{prefix}sweep``, ``{prefix}best`` and ``{prefix}final_pred``.
    """
    p = prefix
    return f"""
{p}lams AS (SELECT CAST(x AS DOUBLE) * 0.5 AS lam FROM range(0, 21) r(x)),
{p}t AS (SELECT user_id, movie_id, rating, {YEAR_SQL} AS year, {DRAMA_SQL} AS drama FROM {train}),
{p}v AS (SELECT user_id, movie_id, rating, ts, {YEAR_SQL} AS year, {DRAMA_SQL} AS drama FROM {validation}),
{p}mu AS (SELECT avg(rating) AS mu FROM {p}t),
{p}bi AS (SELECT lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i, count(*) AS n
       FROM {p}t, {p}mu, {p}lams GROUP BY lam, movie_id),
{p}bu AS (SELECT bi.lam, t.user_id, sum(rating - mu - b_i) / (count(*) + bi.lam) AS b_u, count(*) AS n
       FROM {p}t t JOIN {p}bi bi ON t.movie_id = bi.movie_id, {p}mu GROUP BY bi.lam, t.user_id),
{p}byr AS (SELECT bi.lam, t.year, sum(rating - mu - b_i - b_u) / (count(*) + bi.lam) AS b_y, count(*) AS n
        FROM {p}t t JOIN {p}bi bi ON t.movie_id = bi.movie_id
        JOIN {p}bu bu ON bu.user_id = t.user_id AND bu.lam = bi.lam, {p}mu GROUP BY bi.lam, t.year),
{p}bd AS (SELECT bi.lam, t.drama, sum(rating - mu - b_i - b_u - b_y) / (count(*) + bi.lam) AS b_d, count(*) AS n
       FROM {p}t t JOIN {p}bi bi ON t.movie_id = bi.movie_id
       JOIN {p}bu bu ON bu.user_id = t.user_id AND bu.lam = bi.lam
       JOIN {p}byr byr ON byr.year IS NOT DISTINCT FROM t.year AND byr.lam = bi.lam, {p}mu GROUP BY bi.lam, t.drama),
{p}pred AS (
  SELECT v.*, lams.lam, mu,
         mu + b_i AS p_movie, mu + b_i + b_u AS p_user, mu + b_i + b_u + b_y AS p_year,
         mu + b_i + b_u + b_y + b_d AS prediction
  FROM {p}v v CROSS JOIN {p}lams lams CROSS JOIN {p}mu
  LEFT JOIN {p}bi bi ON bi.lam = lams.lam AND bi.movie_id = v.movie_id
  LEFT JOIN {p}bu bu ON bu.lam = lams.lam AND bu.user_id = v.user_id
  LEFT JOIN {p}byr byr ON byr.lam = lams.lam AND byr.year IS NOT DISTINCT FROM v.year
  LEFT JOIN {p}bd bd ON bd.lam = lams.lam AND bd.drama = v.drama
),
{p}sweep AS (
  SELECT lam, CASE WHEN count(prediction) = count(*) THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse
  FROM {p}pred GROUP BY lam
),
{p}best AS (SELECT lam, rmse FROM {p}sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),
{p}final_pred AS (SELECT pred.* FROM {p}pred pred JOIN {p}best best ON pred.lam = best.lam)
"""


EFFECTS_SWEEP_CTE = HOLDOUT_SPLIT_CTE + "," + effects_ctes("train", "validation") + """,
lm1 AS (SELECT regr_slope(rating, movie_id) AS b1, regr_intercept(rating, movie_id) AS b0 FROM train),
mom AS (SELECT avg(rating) AS my, avg(movie_id) AS m1, avg(user_id) AS m2,
               var_pop(movie_id) AS v1, var_pop(user_id) AS v2, covar_pop(movie_id, user_id) AS c12,
               covar_pop(movie_id, rating) AS c1y, covar_pop(user_id, rating) AS c2y FROM train),
lm2 AS (SELECT b1, b2, my - b1 * m1 - b2 * m2 AS b0 FROM (
          SELECT *, (v2 * c1y - c12 * c2y) / (v1 * v2 - c12 * c12) AS b1,
                    (v1 * c2y - c12 * c1y) / (v1 * v2 - c12 * c12) AS b2 FROM mom))
"""


def _rmse_sql(pred: str) -> str:
    return f"CASE WHEN count({pred}) = count(*) THEN sqrt(avg(power(rating - ({pred}), 2))) END"


MODEL_GLOBAL_AVERAGE_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('mu')} AS rmse, count(*) AS n FROM v, mu"
MODEL_LM_MOVIE_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('b0 + b1 * movie_id')} AS rmse, count(*) AS n FROM v, lm1"
MODEL_LM_MOVIE_USER_SQL = (EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('b0 + b1 * movie_id + b2 * user_id')} AS rmse, "
                           "count(*) AS n FROM v, lm2")
MODEL_MOVIE_EFFECT_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('p_movie')} AS rmse, count(*) AS n FROM pred WHERE lam = 0"
MODEL_USER_EFFECT_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('p_user')} AS rmse, count(*) AS n FROM pred WHERE lam = 0"
MODEL_YEAR_EFFECT_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('p_year')} AS rmse, count(*) AS n FROM pred WHERE lam = 0"
MODEL_DRAMA_EFFECT_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('prediction')} AS rmse, count(*) AS n FROM pred WHERE lam = 0"
LAMBDA_SWEEP_SQL = EFFECTS_SWEEP_CTE + "SELECT lam, rmse FROM sweep"
BEST_LAMBDA_SQL = EFFECTS_SWEEP_CTE + "SELECT lam, rmse FROM best"
MODEL_REGULARIZED_SQL = EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('prediction')} AS rmse, count(*) AS n FROM final_pred"
MODEL_ROUNDED_SQL = (EFFECTS_SWEEP_CTE + f"SELECT {_rmse_sql('round_even(prediction * 2, 0) / 2')} AS rmse, "
                     "count(*) AS n FROM final_pred")
PREDICT_RATINGS_SQL = EFFECTS_SWEEP_CTE + "SELECT user_id, movie_id, rating, ts, prediction FROM final_pred"
REGULARIZED_EFFECTS_SQL = EFFECTS_SWEEP_CTE + """
SELECT 'mean' AS stage, CAST(NULL AS VARCHAR) AS key, (SELECT count(*) FROM t) AS n, mu AS effect FROM mu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), n, b_i FROM bi JOIN best USING (lam)
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, b_u FROM bu JOIN best USING (lam)
UNION ALL SELECT 'year', year, n, b_y FROM byr JOIN best USING (lam)
UNION ALL SELECT 'drama', CAST(drama AS VARCHAR), n, b_d FROM bd JOIN best USING (lam)
"""
MODEL_LEADERBOARD_SQL = EFFECTS_SWEEP_CTE + f"""
SELECT 1 AS step, 'Global Average' AS method, (SELECT {_rmse_sql('mu')} FROM v, mu) AS rmse
UNION ALL SELECT 2, 'LM with movie effect', (SELECT {_rmse_sql('b0 + b1 * movie_id')} FROM v, lm1)
UNION ALL SELECT 3, 'LM with movie and user effect', (SELECT {_rmse_sql('b0 + b1 * movie_id + b2 * user_id')} FROM v, lm2)
UNION ALL SELECT 4, 'Movie Effect Model', (SELECT {_rmse_sql('p_movie')} FROM pred WHERE lam = 0)
UNION ALL SELECT 5, 'Movie & User Effect Model', (SELECT {_rmse_sql('p_user')} FROM pred WHERE lam = 0)
UNION ALL SELECT 6, 'Movie, User & Year Effect Model', (SELECT {_rmse_sql('p_year')} FROM pred WHERE lam = 0)
UNION ALL SELECT 7, 'Movie, User, Year and Drama Effect Model', (SELECT {_rmse_sql('prediction')} FROM pred WHERE lam = 0)
UNION ALL SELECT 8, 'Regularized Model', (SELECT {_rmse_sql('prediction')} FROM final_pred)
UNION ALL SELECT 9, 'Final Model', (SELECT {_rmse_sql('round_even(prediction * 2, 0) / 2')} FROM final_pred)
"""
MODEL_ERROR_PROFILE_SQL = EFFECTS_SWEEP_CTE + f""",
rated AS (
  SELECT p.rating, p.prediction, c.genres, (SELECT count(*) FROM t WHERE t.movie_id = p.movie_id) AS movie_n,
         (SELECT count(*) FROM t WHERE t.user_id = p.user_id) AS user_n
  FROM final_pred p LEFT JOIN catalogue c ON c.movie_id = p.movie_id),
sliced AS (
  SELECT 'rating' AS slice, printf('%.1f', rating) AS value, rating, prediction FROM rated
  UNION ALL SELECT 'genre', unnest(coalesce(string_split(genres, '|'), [NULL])), rating, prediction FROM rated
  UNION ALL SELECT 'movie', CAST(CAST(power(10, floor(log10(movie_n))) AS BIGINT) AS VARCHAR), rating, prediction FROM rated
  UNION ALL SELECT 'user', CAST(CAST(power(10, floor(log10(user_n))) AS BIGINT) AS VARCHAR), rating, prediction FROM rated)
SELECT slice, value, count(*) AS n, {_rmse_sql('prediction')} AS rmse, avg(prediction - rating) AS bias FROM sliced GROUP BY slice, value
"""
