"""Resample irregular ticks into closes, returns, OHLC bars, forward-filled prices and bands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    period_number,
    period_start,
)
from tickwarden.operators.ordered import assign_overlapping_blocks
from tickwarden.operators.ticks import (
    first_tick_value,
    last_tick_value,
    filter_priced_ticks,
)

MINUTES_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_MINUTE


def minute_bars(archive: DataFrame) -> DataFrame:
    """Aggregate ticks into OHLC bars per symbol and epoch ``minute``, omitting empty minutes."""
    return (
        filter_priced_ticks(archive)
        .groupBy(
            "symbol", period_number("quote_time", SECONDS_PER_MINUTE).alias("minute")
        )
        .agg(
            first_tick_value("price").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_tick_value("price").alias("close_price"),
            F.max("quote_time").alias("closed_at"),
            F.count("*").alias("ticks"),
        )
    )


def minute_closes(archive: DataFrame) -> DataFrame:
    """Return each symbol's closing price for every minute with a priced tick."""
    return minute_bars(archive).select("symbol", "minute", "close_price")


def minute_returns(archive: DataFrame, max_abs_return: float = 0.005) -> DataFrame:
    """Compute the ``log_return`` between the closes of consecutive minutes.

    Moves larger in magnitude than ``max_abs_return`` are dropped as bad prints.
    """
    window = Window.partitionBy("symbol", "block").orderBy("minute")
    is_consecutive = F.lag("minute").over(window) == F.col("minute") - 1
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(window))
    return (
        assign_overlapping_blocks(
            minute_closes(archive), "minute", MINUTES_PER_DAY, before=1
        )
        .withColumn("log_return", F.when(is_consecutive, log_return))
        .where(F.col("in_own_block") & (F.abs("log_return") <= max_abs_return))
        .select("symbol", F.col("block").alias("epoch_day"), "minute", "log_return")
    )


def build_bars(
    archive: DataFrame, intervals: Sequence[int] = (1, 5, 60, MINUTES_PER_DAY)
) -> DataFrame:
    """Build OHLC bars for each interval (in minutes) in a single pass over the ticks."""
    start_minute = F.col("minute") - F.pmod("minute", "bar_minutes")
    return (
        minute_bars(archive)
        .withColumn("bar_minutes", F.explode(F.lit(list(intervals))))
        .groupBy(
            "symbol",
            "bar_minutes",
            period_start(start_minute, SECONDS_PER_MINUTE).alias("bar_start"),
        )
        .agg(
            F.min_by("open_price", "minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "minute").alias("close_price"),
            F.sum("ticks").alias("ticks"),
        )
    )


def forward_fill_minutes(archive: DataFrame, max_fill_minutes: int = 30) -> DataFrame:
    """Return one price per minute, forward-filling each close for up to ``max_fill_minutes``."""
    minute = F.col("minute")
    next_minute = F.lead(minute).over(
        Window.partitionBy("symbol", "block").orderBy(minute)
    )
    return (
        assign_overlapping_blocks(
            minute_bars(archive), "minute", MINUTES_PER_DAY, after=max_fill_minutes
        )
        .withColumn("carried_to", F.least(minute + max_fill_minutes, next_minute - 1))
        .where("in_own_block")
        .withColumn("slot", F.explode(F.sequence(minute, "carried_to")))
        .select(
            "symbol",
            period_start(F.col("slot"), SECONDS_PER_MINUTE).alias("minute_start"),
            F.col("close_price").alias("price"),
            F.col("closed_at").alias("priced_at"),
            F.when(F.col("slot") == minute, F.col("ticks")).otherwise(0).alias("ticks"),
        )
    )


def bollinger_bands(
    archive: DataFrame, fast_period: int = 5, slow_period: int = 20, width: float = 3.0
) -> DataFrame:
    """Compute fast and slow moving averages of closes, with Bollinger Bands around the slow one.

    Empty minutes and overnight gaps are skipped. Each value is null until its window is full.
    """
    closes = minute_closes(archive).withColumn(
        "day", F.floor(F.col("minute") / MINUTES_PER_DAY)
    )
    window = Window.partitionBy("symbol", "day").orderBy("minute")

    def compute_rolling(period: int, aggregate: Column) -> Column:
        has_full_window = F.row_number().over(window) >= period
        return F.when(
            has_full_window, aggregate.over(window.rowsBetween(1 - period, 0))
        )

    return (
        closes.unionByName(
            _daily_lookback_closes(closes, max(fast_period, slow_period) - 1)
        )
        .withColumns(
            {
                "fast_mean": compute_rolling(fast_period, F.avg("close_price")),
                "slow_mean": compute_rolling(slow_period, F.avg("close_price")),
                "margin": width
                * compute_rolling(slow_period, F.stddev_samp("close_price")),
            }
        )
        .where(F.col("minute") >= F.col("day") * MINUTES_PER_DAY)
        .select(
            "symbol",
            period_start(F.col("minute"), SECONDS_PER_MINUTE).alias("minute_start"),
            "close_price",
            "fast_mean",
            "slow_mean",
            (F.col("slow_mean") + F.col("margin")).alias("upper_band"),
            (F.col("slow_mean") - F.col("margin")).alias("lower_band"),
        )
    )


def _daily_lookback_closes(closes: DataFrame, lookback: int) -> DataFrame:
    """Return each symbol's last ``lookback`` closes before each day, labelled with that day."""

    def take_latest(close_array: Column) -> Column:
        return F.slice(F.sort_array(close_array, asc=False), 1, lookback)

    latest_closes = closes.groupBy("symbol", "day").agg(
        take_latest(F.collect_list(F.struct("minute", "close_price"))).alias("tail")
    )
    lookback_window = (
        Window.partitionBy("symbol").orderBy("day").rowsBetween(-max(lookback, 1), -1)
    )
    return latest_closes.withColumn(
        "tails", F.collect_list("tail").over(lookback_window)
    ).select("symbol", "day", F.inline(take_latest(F.flatten("tails"))))
