"""Market-level tick aggregations: trading sessions, top movers, breadth and lead-lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import SECONDS_PER_MINUTE, floor_time, seconds_between
from tickwarden.operators.markets import join_markets, with_market_time
from tickwarden.operators.ticks import (
    last_tick_value,
    filter_finite_ticks,
    filter_priced_ticks,
)


def session_summaries(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """Summarize prices and returns since the previous close per market, symbol and local session.

    Only the last tick in each second affects the time-weighted price, so ticks are pre-aggregated
    by second. This limits each session partition to 86,400 rows.
    """
    second_bars = (
        filter_priced_ticks(archive)
        .groupBy("symbol", "quote_time")
        .agg(
            F.count("*").alias("ticks"),
            F.min_by("price", "tick_id").alias("open_price"),
            F.max_by("price", "tick_id").alias("close_price"),
        )
    )
    session_keys = ("market", "symbol", "local_date")
    next_quote_time = F.lead("quote_time").over(
        Window.partitionBy(*session_keys).orderBy("quote_time")
    )
    held_seconds = F.col("held_seconds")
    date_window = Window.partitionBy("market", "symbol").orderBy("local_date")
    previous_close = F.lag("close_price").over(date_window)
    return (
        with_market_time(second_bars, markets, "quote_time")
        .where("is_open")
        .withColumn("held_seconds", seconds_between("quote_time", next_quote_time))
        .groupBy(*session_keys)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.min_by("open_price", "quote_time").alias("open_price"),
            F.max_by("close_price", "quote_time").alias("close_price"),
            (F.sum(F.col("close_price") * held_seconds) / F.sum(held_seconds)).alias(
                "time_weighted_price"
            ),
        )
        .withColumns(
            {
                "overnight_gap": F.col("open_price") / previous_close - 1,
                "daily_return": F.col("close_price") / previous_close - 1,
            }
        )
        .withColumnRenamed("local_date", "session_date")
    )


def closing_changes(archive: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the last ``percent_change`` per market, local date and listed symbol."""
    return (
        with_market_time(
            filter_finite_ticks(archive, "percent_change"), markets, "quote_time"
        )
        .groupBy("market", "local_date", "symbol")
        .agg(last_tick_value("percent_change").alias("percent_change"))
    )


def top_movers(archive: DataFrame, markets: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` gainers and losers per market and local date."""
    change = F.col("percent_change")
    partition_keys = ("market", "local_date", "side")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        closing_changes(archive, markets)
        .where(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(*partition_keys, "place", "symbol", change)
    )


def breadth(
    archive: DataFrame, markets: DataFrame, bucket_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute advance/decline counts and the mean percent change per market and time bucket."""
    change = F.col("percent_change")
    latest_changes = (
        filter_finite_ticks(archive, "percent_change")
        .groupBy(
            "symbol", floor_time("quote_time", bucket_seconds).alias("bucket_start")
        )
        .agg(last_tick_value("percent_change").alias("percent_change"))
    )
    return (
        join_markets(latest_changes, markets)
        .groupBy("market", "bucket_start")
        .agg(
            F.count_if(change > 0).alias("advancing"),
            F.count_if(change < 0).alias("declining"),
            F.count_if(change == 0).alias("unchanged"),
            F.avg(change).alias("mean_change"),
        )
    )


def lead_lag(
    archive: DataFrame,
    markets: DataFrame,
    lags: Sequence[int] = (0, 1),
    min_days: int = 3,
) -> DataFrame:
    """Correlate the median daily changes of each market pair at the given ``lags``, in days.

    The self-join runs after aggregating to one row per market and day, so its size depends on the
    number of markets and days, not on tick volume.
    """
    daily_changes = (
        closing_changes(archive, markets)
        .groupBy("market", "local_date")
        .agg(F.median("percent_change").alias("move"))
    )
    leaders = (
        daily_changes.toDF("leader", "local_date", "lead")
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .withColumn("local_date", F.date_add("local_date", "lag_days"))
    )
    followers = daily_changes.toDF("follower", "local_date", "follow")

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    stddev_product = F.stddev_pop("lead") * F.stddev_pop("follow")
    correlation = F.try_divide(F.covar_pop("lead", "follow"), stddev_product)
    return (
        leaders.join(followers, "local_date")
        .where(F.col("leader") != F.col("follower"))
        .groupBy("leader", "follower", "lag_days")
        .agg(
            F.count("*").alias("days"),
            F.when(has_variance("lead") & has_variance("follow"), correlation).alias(
                "correlation"
            ),
        )
        .where(F.col("days") >= min_days)
    )
