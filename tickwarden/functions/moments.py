"""Mergeable partial aggregates (moments) for computing the mean and standard deviation.

Overlapping windows share most of their ticks. Pre-aggregating short, disjoint intervals and merging
the results reads each tick once and shuffles partial aggregates instead of raw ticks.
Each partial aggregate consists of the columns in ``MOMENT_COLUMNS``.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MOMENT_COLUMNS = (
    "prices",
    "price_sum",
    "squared_deviations",
    "low_price",
    "high_price",
)


def aggregate_moments(price: Column) -> list[Column]:
    """Return aggregate expressions for the moments of the non-null ``price`` values."""
    return [
        F.count(price).alias("prices"),
        F.sum(price).alias("price_sum"),
        (F.var_pop(price) * F.count(price)).alias("squared_deviations"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
    ]


def merge_moments(window: WindowSpec | None = None) -> list[Column]:
    """Return expressions that merge moments per group, or over ``window`` if one is given.

    For k partial aggregates with counts n, sums s, means m and overall mean M, the between-group
    sum of squares is ``sum(n * (m - M)^2) = k * (cov(s, m) - M * cov(n, m))``. Unlike a difference
    of sums of squares, this is numerically stable when prices are large and nearly equal.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    partial_mean = F.try_divide("price_sum", "prices")
    count = apply_window(F.sum("prices"))
    total = apply_window(F.sum("price_sum"))
    ss_between = apply_window(F.count("price_sum")) * (
        apply_window(F.covar_pop("price_sum", partial_mean))
        - F.try_divide(total, count) * apply_window(F.covar_pop("prices", partial_mean))
    )
    ss_within = apply_window(F.sum("squared_deviations"))
    return [
        F.coalesce(count, F.lit(0)).alias("prices"),
        total.alias("price_sum"),
        (ss_within + F.greatest(ss_between, F.lit(0.0))).alias("squared_deviations"),
        apply_window(F.min("low_price")).alias("low_price"),
        apply_window(F.max("high_price")).alias("high_price"),
    ]


def merge_moment_pair(left: Column, right: Column) -> Column:
    """Merge the moment structs of two disjoint samples. Either sample may be empty."""

    def sum_field(name: str) -> Column:
        return F.coalesce(left[name] + right[name], left[name], right[name])

    def mean(moments: Column) -> Column:
        return F.try_divide(moments["price_sum"], moments["prices"])

    weight = left["prices"] * F.try_divide(right["prices"], sum_field("prices"))
    ss_between = F.coalesce(weight * (mean(left) - mean(right)) ** 2, F.lit(0.0))
    return F.struct(
        sum_field("prices").alias("prices"),
        sum_field("price_sum").alias("price_sum"),
        (sum_field("squared_deviations") + ss_between).alias("squared_deviations"),
        F.least(left["low_price"], right["low_price"]).alias("low_price"),
        F.greatest(left["high_price"], right["high_price"]).alias("high_price"),
    )


def sample_statistics(get_field: Callable[[str], Column] = F.col) -> list[Column]:
    """Derive the count, min, max, mean and sample standard deviation from moments.

    A constant series yields exactly its price and a zero standard deviation, so rounding errors
    never flag it. To read moments from a struct instead of the row, pass the struct's ``getField``.
    """
    count = get_field("prices")
    low = get_field("low_price")
    high = get_field("high_price")
    mean = F.when(low == high, low).otherwise(
        F.try_divide(get_field("price_sum"), count)
    )
    sum_squares = F.when(low == high, 0.0).otherwise(get_field("squared_deviations"))
    return [
        count.alias("prices"),
        low.alias("low_price"),
        high.alias("high_price"),
        mean.alias("avg_price"),
        F.when(count > 1, F.sqrt(sum_squares / (count - 1))).alias("stddev_price"),
    ]
