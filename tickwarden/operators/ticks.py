"""Filtered views of the tick archive, from least to most restrictive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    exchange_shifted,
    is_known_zone,
    period_number,
)
from tickwarden.functions.numbers import finite_or_null, is_finite
from tickwarden.operators.ordered import SlicedOrder, sample_split_points

TICK_ORDER = ("quote_time", "tick_id")


def filter_keyed_ticks(archive: DataFrame) -> DataFrame:
    """Return ticks with a non-null ``symbol`` and ``quote_time``, leaving values unchanged."""
    return archive.where(F.col("symbol").isNotNull() & F.col("quote_time").isNotNull())


def clean_ticks(archive: DataFrame) -> DataFrame:
    """Return keyed ticks with non-finite prices and percent changes replaced by null."""
    cleaned_columns = {
        name: finite_or_null(F.col(name)) for name in ("price", "percent_change")
    }
    return filter_keyed_ticks(archive).withColumns(cleaned_columns)


def filter_finite_ticks(archive: DataFrame, column: str) -> DataFrame:
    """Return keyed ticks with a finite value in ``column``."""
    return filter_keyed_ticks(archive).where(is_finite(F.col(column)))


def filter_priced_ticks(archive: DataFrame) -> DataFrame:
    """Return keyed ticks with a finite, positive price, as required for returns and charts."""
    return filter_finite_ticks(archive, "price").where(F.col("price") > 0)


def as_quote_ticks(archive: DataFrame) -> DataFrame:
    """Convert archived ticks with a known time zone to the detector's parsed message schema."""
    return (
        clean_ticks(archive)
        .where(is_known_zone("zone_name"))
        .select(
            "symbol",
            "price",
            F.col("quote_time").alias("timestamp"),
            exchange_shifted(F.col("quote_time"), F.col("zone_name")).alias(
                "timestamp_utc"
            ),
            "percent_change",
        )
    )


def tick_order(archive: DataFrame) -> SlicedOrder:
    """Build the per-symbol tick ordering, partitioned by day with oversized days split further."""
    daily_order = SlicedOrder(
        ["symbol"], TICK_ORDER, period_number("quote_time", SECONDS_PER_DAY)
    )
    return daily_order.balanced(sample_split_points(archive))


def first_tick_value(column: str) -> Column:
    """Return an aggregate expression that selects ``column`` from the group's first tick."""
    return F.min_by(column, F.struct(*TICK_ORDER))


def last_tick_value(column: str) -> Column:
    """Return an aggregate expression that selects ``column`` from the group's last tick."""
    return F.max_by(column, F.struct(*TICK_ORDER))
