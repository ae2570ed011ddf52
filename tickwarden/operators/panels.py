"""Queries for the dashboard's price and volume panels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_MINUTE,
    floor_time,
    to_local_time,
    utc_date,
)
from tickwarden.functions.text import format_utc_timestamp
from tickwarden.operators.markets import with_market_time


def price_series(
    ticks: DataFrame,
    markets: DataFrame,
    start: datetime | Column,
    end: datetime | Column,
    market_names: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    time: str = "quote_time",
) -> DataFrame:
    """Return stored ticks from ``start`` to ``end`` inclusive, per market and with local time.

    ``market_names`` and ``symbols`` default to all. The time range and symbol filters are pushed
    down to the scan. Pass ``time="timestamp"`` to read the verdict table, whose ``is_anomaly``
    column is preserved.
    """
    ticks = ticks.where(F.col(time).between(start, end))
    if symbols is not None:
        ticks = ticks.where(F.col("symbol").isin(list(symbols)))
    if market_names is not None:
        markets = markets.where(F.col("market").isin(list(market_names)))
    local_time = format_utc_timestamp("local_clock").alias("local_time")
    anomaly_cols = ["is_anomaly"] if "is_anomaly" in ticks.columns else []
    return with_market_time(ticks, markets, time).select(
        "market", "symbol", time, local_time, "price", "percent_change", *anomaly_cols
    )


def volume_series(
    ticks: DataFrame, bucket_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute volume per time bucket from the parsed quotes' cumulative volume for the local day.

    Uses the running maximum, so duplicate and late-arriving quotes never produce negative volume.
    """
    local_date = utc_date(to_local_time("timestamp", F.col("zone_name"))).alias(
        "local_date"
    )
    bucket_start = floor_time("timestamp", bucket_seconds).alias("bucket_start")
    day_window = Window.partitionBy("symbol", "local_date").orderBy("bucket_start")
    return (
        ticks.where(F.col("day_volume") >= 0)
        .groupBy("symbol", local_date, bucket_start)
        .agg(F.max("day_volume").alias("day_volume"))
        .withColumn("day_volume", F.max("day_volume").over(day_window))
        .withColumn(
            "volume",
            F.col("day_volume") - F.lag("day_volume", default=0).over(day_window),
        )
    )
