"""Error measures and least-squares baselines, as aggregate expressions.

Several predictors are scored in one pass over the validation rows: each
RMSE is a pair of aggregate expressions inside one ``agg``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse_expr(truth: Column, prediction: Column) -> Column:
    """sqrt(mean((truth - prediction)^2)) over all rows, divisor n; null if any prediction is null."""
    sq = F.pow(truth - prediction, 2)
    return F.when(F.count(prediction) == F.count(F.lit(1)), F.sqrt(F.avg(sq)))


@dataclass(frozen=True)
class LinearFit:
    """rating = intercept + sum(slope_j * x_j), the ids taken as plain numbers."""

    intercept: float
    slopes: tuple[float, ...]
    features: tuple[str, ...]

    def prediction(self) -> Column:
        out = F.lit(self.intercept)
        for name, b in zip(self.features, self.slopes):
            out = out + F.lit(b) * F.col(name).cast("double")
        return out


def fit_nested_least_squares(train: DataFrame, target: str, feature_sets: list[list[str]]) -> list[LinearFit]:
    """Ordinary least squares with an intercept and no penalty, from distributed moments.

    One aggregation returns the means, population variances and covariances
    of every feature named in any of ``feature_sets``; each p x p system is
    then solved on the driver with a pseudo-inverse, which gives the
    smallest-norm slopes when predictors are constant or collinear (a constant
    predictor gets slope 0 and the intercept is the mean).
    """
    names = list(dict.fromkeys(f for fs in feature_sets for f in fs))
    xs = [F.col(f).cast("double") for f in names]
    y = F.col(target).cast("double")
    aggs = [F.avg(y).alias("my")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(x, y).alias(f"cy{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    row = train.agg(*aggs).first()
    fits = []
    for features in feature_sets:
        idx = [names.index(f) for f in features]
        p = len(idx)
        cov = np.zeros((p, p))
        for a in range(p):
            for b in range(a, p):
                i, j = sorted((idx[a], idx[b]))
                cov[a, b] = cov[b, a] = row[f"c{i}_{j}"] or 0.0
        cy = np.array([row[f"cy{i}"] or 0.0 for i in idx])
        slopes = np.linalg.pinv(cov, rcond=1e-12, hermitian=True) @ cy if p else np.zeros(0)
        intercept = float(row["my"]) - float(sum(slopes[a] * (row[f"m{i}"] or 0.0) for a, i in enumerate(idx)))
        fits.append(LinearFit(intercept=intercept, slopes=tuple(float(s) for s in slopes), features=tuple(features)))
    return fits
