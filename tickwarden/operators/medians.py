"""Exact medians for groups of any size.

Most groups are small, so sorting them as arrays is by far the cheapest approach. Skewed groups that
are too large for a single task are detected up front and ranked across multiple tasks instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.numbers import midpoint, sorted_median
from tickwarden.operators.ordered import SlicedOrder, sample_split_points, running_total
from tickwarden.operators.sizing import MAX_GROUP_ROWS, crowded_groups, split_groups
from tickwarden.storage import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each distinct value per group as ``copies``."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))


def weighted_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` of ``value_col``, weighted by ``copies``.

    Ranking is distributed, so no single task has to hold an entire group.
    """
    counts = materialize(counts.select(*keys, value_col, "copies"), "value-counts")
    order = SlicedOrder(keys, [value_col]).balanced(sample_split_points(counts))
    ranked = order.scan(counts, rank=running_total(F.col("copies")))
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    lower_median = F.min(F.when(2 * F.col("rank") >= F.col("size"), F.col(value_col)))
    upper_median = F.min(F.when(2 * F.col("rank") > F.col("size"), F.col(value_col)))
    return (
        ranked.join(materialize(group_sizes, "group-sizes"), list(keys))
        .groupBy(*keys)
        .agg(midpoint(lower_median, upper_median).alias("median"))
    )


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each group's exact ``median`` of the non-null column ``value_col``."""

    def compute_array_medians(small_groups: DataFrame) -> DataFrame:
        grouped = small_groups.groupBy(*keys).agg(
            F.sort_array(F.collect_list(value_col)).alias("values")
        )
        return grouped.select(*keys, sorted_median(F.col("values")).alias("median"))

    skewed_keys = crowded_groups(df, keys, max_group_rows)
    if skewed_keys is None:
        return compute_array_medians(df)
    small_groups, large_groups = split_groups(df, skewed_keys)
    large_medians = weighted_medians(
        value_counts(large_groups, keys, value_col), keys, value_col
    )
    return compute_array_medians(small_groups).unionByName(large_medians)
