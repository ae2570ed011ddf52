"""Hourly price baselines computed with iterative sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import SECONDS_PER_HOUR, floor_time
from tickwarden.functions.moments import merge_moments, sample_statistics
from tickwarden.functions.numbers import meets_abs_threshold, z_score
from tickwarden.operators.medians import value_counts
from tickwarden.operators.sizing import MAX_GROUP_ROWS, crowded_groups, split_groups
from tickwarden.operators.ticks import filter_finite_ticks
from tickwarden.storage import materialize

_HOUR_KEY = ["symbol", "hour_start"]
_RESULT_TYPES = {
    "rounds": "int",
    "removed": "bigint",
    "kept": "bigint",
    "avg_price": "double",
    "stddev_price": "double",
}


def clipped_baselines(
    archive: DataFrame, threshold: float = 3.0, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute sigma-clipped price statistics per symbol and hour.

    Prices at least ``threshold`` standard deviations from the mean are removed until no outliers
    remain. Groups of up to ``max_group_rows`` prices are clipped within a single task. Larger
    groups use iterative distributed aggregation, which gives the same result.
    """
    if threshold < 1:
        raise ValueError("a threshold below 1 could remove every price")
    hour = floor_time("quote_time", SECONDS_PER_HOUR).alias("hour_start")
    prices = filter_finite_ticks(archive, "price").select("symbol", hour, "price")
    skewed_keys = crowded_groups(prices, _HOUR_KEY, max_group_rows)
    if skewed_keys is None:
        return _clip_in_arrays(prices, threshold)
    small, large = split_groups(prices, skewed_keys)
    return _clip_in_arrays(small, threshold).unionByName(
        _clip_by_aggregation(large, threshold)
    )


def _clip_in_arrays(prices: DataFrame, threshold: float) -> DataFrame:
    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def clip_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip(group, threshold) for group in groups], columns=list(_RESULT_TYPES)
        )

    grouped = prices.groupBy(*_HOUR_KEY).agg(F.collect_list("price").alias("prices"))
    return grouped.withColumn("baseline", clip_udf("prices")).select(
        *_HOUR_KEY, "baseline.*"
    )


def _clip(prices: np.ndarray, threshold: float) -> tuple:
    inliers, rounds = np.sort(prices), 0
    while inliers[0] < inliers[-1]:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) >= threshold * stddev
        if not (0 < stddev < np.inf and is_outlier.any()):
            return rounds, len(prices) - len(inliers), len(inliers), mean, stddev
        inliers, rounds = inliers[~is_outlier], rounds + 1
    return (
        rounds,
        len(prices) - len(inliers),
        len(inliers),
        inliers[0],
        0.0 if len(inliers) > 1 else None,
    )


def _clip_by_aggregation(prices: DataFrame, threshold: float) -> DataFrame:
    """Sigma-clip large groups using iterative distributed aggregation.

    Inliers always form a contiguous range, so only summary statistics for each group need to be
    carried between iterations.
    """
    price, frequency = F.col("price"), F.col("copies")
    counts = materialize(value_counts(prices, _HOUR_KEY, "price"), "crowded-hours")

    def is_outlier(value: Column) -> Column:
        return meets_abs_threshold(
            z_score(value, F.col("avg_price"), F.col("stddev_price")), threshold
        )

    def aggregate_stats(flagged_counts: DataFrame) -> DataFrame:
        is_inlier = F.col("is_kept")
        summaries = flagged_counts.withColumns(
            {
                "prices": F.when(is_inlier, frequency),
                "price_sum": F.when(is_inlier, frequency * price),
                "squared_deviations": F.lit(0.0),
                "low_price": F.when(is_inlier, price),
                "high_price": F.when(is_inlier, price),
            }
        )
        hourly_stats = summaries.groupBy(*_HOUR_KEY, "rounds").agg(
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("removed"),
            *merge_moments(),
        )
        has_outliers = is_outlier(F.col("low_price")) | is_outlier(F.col("high_price"))
        hourly_stats = hourly_stats.select(
            *_HOUR_KEY, "rounds", "removed", *sample_statistics()
        )
        return materialize(
            hourly_stats.withColumn("unsettled", has_outliers), "clipped-hours"
        )

    state = aggregate_stats(
        counts.withColumns({"is_kept": F.lit(True), "rounds": F.lit(0)})
    )
    next_round_columns = {
        "is_kept": price.between(F.col("low_price"), F.col("high_price"))
        & ~is_outlier(price),
        "rounds": F.col("rounds") + F.col("unsettled").cast("int"),
    }
    while not state.where("unsettled").isEmpty():
        state = aggregate_stats(
            counts.join(state, _HOUR_KEY).withColumns(next_round_columns)
        )
    return state.withColumnRenamed("prices", "kept").select(*_HOUR_KEY, *_RESULT_TYPES)
