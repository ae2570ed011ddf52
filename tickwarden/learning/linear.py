"""Linear models evaluated as column expressions, so scoring stays within whole-stage codegen."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LinearFit(NamedTuple):
    """A fitted ``prediction`` expression and the standard ``deviation`` of training residuals."""

    prediction: Column
    deviation: float


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into a Spark ML ``features`` vector."""
    return array_to_vector(F.array(*columns)).alias("features")


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Return the weighted sum of ``columns`` plus ``intercept``."""
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(weights, columns, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def fit_ridge(
    df: DataFrame, target: Column, columns: Sequence[str], penalty: float
) -> LinearFit:
    """Fit a ridge regression of ``target`` on the standardised ``columns`` of a non-empty ``df``.

    A single aggregation computes the means and covariances needed for the coefficients and the
    residual variance. Constant and collinear columns are supported.
    """
    variables = [*map(F.col, columns), target]
    cov_expr = F.array(
        *[F.array(*[F.covar_pop(a, b) for b in variables]) for a in variables]
    )
    means, covariances = map(
        np.array, df.agg(F.array(*map(F.avg, variables)), cov_expr).first()
    )

    feature_cov = covariances[:-1, :-1]
    target_cov = covariances[:-1, -1]
    regularised_cov = feature_cov + penalty * np.diag(np.diag(feature_cov))
    weights = np.linalg.lstsq(regularised_cov, target_cov, rcond=1e-12)[0]
    residual_weights = np.append(-weights, 1.0)
    return LinearFit(
        weighted_sum(columns, weights, intercept=residual_weights @ means),
        float(np.sqrt(max(residual_weights @ covariances @ residual_weights, 0.0))),
    )


def fit_ridge_with_prior(
    df: DataFrame, target: Column, prior: Mapping[str, float], penalty: float
) -> Column:
    """Fit a ridge regression that shrinks toward the ``prior`` weights and return its prediction.

    The intercept shrinks toward zero. ``df`` may be empty, in which case the prior is used.
    """
    features = [*map(F.col, prior), F.lit(1.0)]
    variables = [*features, target]
    sums = [
        F.array(*(F.coalesce(F.sum(a * b), F.lit(0.0)) for b in variables))
        for a in features
    ]
    moments = np.array(df.agg(*sums).first())
    regularised_gram = moments[:, :-1] + penalty * np.eye(len(features))
    rhs = moments[:, -1] + penalty * np.array([*prior.values(), 0.0])
    *weights, intercept = np.linalg.solve(regularised_gram, rhs)
    return weighted_sum(list(prior), weights, intercept)
