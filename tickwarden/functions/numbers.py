"""Numeric validation and z-score helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not NaN or infinite. The range check allows predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the signed z-score of ``value``, or null if ``stddev`` is null or zero."""
    return F.nanvl(F.try_divide(value - mean, stddev), F.lit(None))


def meets_abs_threshold(score: Column, threshold: Column | float) -> Column:
    """Check whether the absolute ``score`` is at least ``threshold``; a null score gives false."""
    return F.coalesce(F.abs(score) >= threshold, F.lit(False))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even sizes."""
    count = F.size(values)
    return midpoint(values[F.shiftright(count - 1, 1)], values[F.shiftright(count, 1)])


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two numbers without overflow."""
    return low / 2 + high / 2
