"""Change point detection for sustained intraday shifts in a symbol's price level."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    period_number,
    period_start,
)
from tickwarden.operators.medians import group_medians
from tickwarden.operators.sizing import MAX_GROUP_ROWS
from tickwarden.operators.ticks import filter_priced_ticks


def segment_price_levels(
    archive: DataFrame, penalty: float = 1e-5, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Split each symbol's UTC day into constant-level segments that minimize the total cost.

    A minute's level is the log of its median price. The cost is the sum of squared deviations of
    levels from their segment's mean, plus ``penalty`` per segment. A day has at most 1,440
    levels, regardless of its tick count.
    """
    ticks = filter_priced_ticks(archive).withColumn(
        "minute", period_number("quote_time", SECONDS_PER_MINUTE)
    )
    medians = group_medians(ticks, ["symbol", "minute"], "price", max_group_rows)
    point = F.struct("minute", F.log("median").alias("level"))
    days = medians.groupBy(
        "symbol", F.floor(F.col("minute") / (SECONDS_PER_DAY // SECONDS_PER_MINUTE))
    ).agg(F.sort_array(F.collect_list(point)).alias("points"))

    @F.pandas_udf("array<int>")
    def find_boundaries(series: pd.Series) -> pd.Series:
        return pd.Series(
            [find_optimal_boundaries(levels, penalty) for levels in series],
            dtype=object,
        )

    bounds = F.col("bounds")
    segments = F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, index: F.slice("points", bounds[index] + 1, end - bounds[index]),
    )
    segment = F.col("stretch")
    level_sum = F.aggregate(
        segment["level"], F.lit(0.0), lambda total, level: total + level
    )
    return (
        days.withColumn("bounds", find_boundaries("points.level"))
        .select("symbol", F.explode(segments).alias("stretch"))
        .select(
            "symbol",
            period_start(F.array_min(segment["minute"]), SECONDS_PER_MINUTE).alias(
                "first_minute"
            ),
            period_start(F.array_max(segment["minute"]), SECONDS_PER_MINUTE).alias(
                "last_minute"
            ),
            F.size(segment).cast("long").alias("minutes"),
            F.exp(level_sum / F.size(segment)).alias("level_price"),
        )
    )


def find_optimal_boundaries(levels: np.ndarray, penalty: float) -> list[int]:
    """Return the boundaries of the minimum-cost segmentation, including 0 and ``len(levels)``.

    Uses optimal partitioning (Jackson et al., 2005). The mean and cost of each candidate final
    segment are updated incrementally, which avoids the rounding error of prefix sums.
    """
    n_points = len(levels)
    lengths = np.arange(n_points, 0, -1, dtype=float)
    centred = levels - np.median(levels)
    means, costs = centred.copy(), np.empty(n_points)
    best_start, best_cost = [0] * (n_points + 1), 0.0
    for end in range(1, n_points + 1):
        costs[end - 1] = best_cost + penalty
        residuals = centred[end - 1] - means[:end]
        mean_deltas = residuals / lengths[-end:]
        means[:end] += mean_deltas
        costs[:end] += residuals * (residuals - mean_deltas)
        best_start[end] = int(costs[:end].argmin())
        best_cost = costs[best_start[end]]

    boundaries = [n_points]
    while boundaries[-1]:
        boundaries.append(best_start[boundaries[-1]])
    return boundaries[::-1]
