"""Unsupervised outlier scoring for ticks."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.learning.features import extract_archive_features
from tickwarden.learning.linear import fit_ridge
from tickwarden.operators.ordered import SlicedOrder, sample_split_points, row_number
from tickwarden.storage import materialize

_CONTEXT_FEATURES = ("log_spread", "log_count")
_NORMAL_DEVIATIONS = 3.0
_MIN_STDDEV = 1e-6
_RANK_ERROR = 0.002


def outlier_scores(
    archive: DataFrame, flagged_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Score every priced tick and flag exactly the top ``flagged_share``, rounded up.

    The model predicts a tick's distance from its window's trimmed mean, given the window's
    volatility and tick count. It is fitted on all ticks, then refitted on the inliers of the first
    fit. The score is the standardised residual.
    """
    features = extract_archive_features(archive).select(
        "tick_id", "symbol", "log_distance", *_CONTEXT_FEATURES
    )
    ticks = materialize(features, "tick-features")
    row_count = ticks.count()
    score = (
        _fit_outlier_score(ticks.where(_fit_outlier_score(ticks) <= _NORMAL_DEVIATIONS))
        if row_count
        else F.lit(0.0)
    )

    scored = ticks.select("tick_id", "symbol", score.alias("score"))
    return scored.withColumn(
        "is_anomaly", _is_in_top_fraction(scored, row_count, flagged_share)
    )


def _is_in_top_fraction(
    scored: DataFrame, row_count: int, fraction: Fraction
) -> Column:
    """Check whether a row is in the top ``fraction`` by score, breaking ties by lowest ``tick_id``.

    An approximate quantile gives a safe lower bound on the cutoff score. Only rows at or above
    that bound are ranked to find the exact cutoff.
    """
    top_k = math.ceil(row_count * fraction)
    if not top_k:
        return F.lit(False)
    quantile = max(0.0, 1 - top_k / row_count - 2 * _RANK_ERROR)
    (min_score,) = scored.approxQuantile("score", [quantile], _RANK_ERROR)
    candidates = scored.where(F.col("score") >= min_score).withColumn(
        "normality", -F.col("score")
    )
    order = SlicedOrder([], ["normality", "tick_id"]).balanced(
        sample_split_points(candidates)
    )
    cutoff = (
        order.scan(candidates, place=row_number())
        .where(F.col("place") == top_k)
        .first()
    )
    wins_tie = (F.col("score") == cutoff.score) & (F.col("tick_id") <= cutoff.tick_id)
    return (F.col("score") > cutoff.score) | wins_tie


def _fit_outlier_score(ticks: DataFrame) -> Column:
    distance = F.col("log_distance")
    fit = fit_ridge(ticks, distance, _CONTEXT_FEATURES, penalty=1e-3)
    return (distance - fit.prediction) / max(fit.deviation, _MIN_STDDEV)
