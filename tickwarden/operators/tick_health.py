"""Data quality checks on archived ticks: latency, bad prices, duplicate keys and reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    exchange_shifted,
    is_known_zone,
    period_number,
    seconds_between,
    utc_date,
)
from tickwarden.operators.markets import join_markets
from tickwarden.operators.medians import group_medians
from tickwarden.operators.ordered import (
    SlicedOrder,
    sample_split_points,
    first_in_run,
    running_max,
)
from tickwarden.operators.sizing import salted_join
from tickwarden.operators.ticks import (
    clean_ticks,
    filter_keyed_ticks,
    filter_priced_ticks,
)

DELAY_FRACTIONS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def delay_seconds() -> Column:
    """Return the seconds between a tick's event time and its arrival time."""
    return seconds_between("quote_time", "received_at")


def delay_percentiles(
    archive: DataFrame,
    markets: DataFrame,
    quantiles: Mapping[str, float] = DELAY_FRACTIONS,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate delay percentiles per market and arrival date, with rank error ``1 / accuracy``."""
    percentiles = F.percentile_approx(
        delay_seconds(), list(quantiles.values()), accuracy
    )
    return (
        join_markets(filter_keyed_ticks(archive), markets)
        .groupBy("market", utc_date("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(delay_seconds() > SECONDS_PER_MINUTE).alias("over_minute"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def late_ticks(archive: DataFrame, lateness_seconds: int = 60) -> DataFrame:
    """Count the ticks a global watermark would drop, per time zone and arrival date.

    Lateness is measured on both true and exchange-shifted event time. A tick is late if it is more
    than ``lateness_seconds`` behind the maximum event time received strictly before it. Ties in
    arrival time are ordered by event time, so simultaneous arrivals never make each other late.
    """
    arrival_order = ["received_at", "time", "tick_id"]
    minute_order = SlicedOrder(
        ["clock"], arrival_order, period_number("received_at", SECONDS_PER_MINUTE)
    )
    balanced_order = minute_order.balanced(
        _explode_event_times(sample_split_points(archive))
    )
    is_late = F.col("newest") - F.col("time") > lateness_seconds
    is_true_event_time = F.col("clock") == 0
    return (
        balanced_order.scan(
            _explode_event_times(archive), newest=running_max(F.col("time"))
        )
        .groupBy("zone_name", utc_date("received_at").alias("received_day"))
        .agg(
            F.count_if(is_true_event_time).alias("ticks"),
            F.count_if(is_true_event_time & is_late).alias("late_true"),
            F.count_if(~is_true_event_time & is_late).alias("late_shifted"),
        )
    )


def find_stale_price_runs(archive: DataFrame, min_seconds: int = 120) -> DataFrame:
    """Find runs of ticks in which a symbol's price is unchanged for at least ``min_seconds``."""
    ticks = filter_priced_ticks(archive).select(
        F.col("tick_id").alias("first_tick_id"),
        "symbol",
        "price",
        F.col("quote_time").alias("started_at"),
        F.col("quote_time").alias("ended_at"),
        F.lit(1).alias("ticks"),
    )
    day = period_number("started_at", SECONDS_PER_DAY)
    daily_order = SlicedOrder(["symbol"], ["started_at", "first_tick_id"], day)
    runs = daily_order.balanced(sample_split_points(ticks)).runs(
        ticks,
        lambda previous: F.col("price") == previous("price"),
        {
            "first_tick_id": first_in_run,
            "price": F.min,
            "started_at": F.min,
            "ended_at": F.max,
            "ticks": F.sum,
        },
        keep=seconds_between("started_at", "ended_at") >= min_seconds,
    )
    return runs.select(*ticks.columns)


def find_decimal_shifts(archive: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find prices that are off by a power of ten and suggest a ``repaired_price``.

    A price is flagged if shifting its decimal point brings it within ``tolerance`` of the hourly
    median. One such price inflates a window's standard deviation enough to mask all real anomalies.
    """
    join_keys = ["hour", "symbol"]
    ticks = filter_priced_ticks(archive).withColumn(
        "hour", period_number("quote_time", SECONDS_PER_HOUR)
    )
    decimal_shift = F.rint(F.log10("price") - F.log10("median_price")).cast("int")
    repaired_price = F.try_divide("price", F.pow(10.0, "slipped_places"))
    return (
        salted_join(ticks, group_medians(ticks, join_keys, "price"), join_keys)
        .select(
            "tick_id",
            "symbol",
            "quote_time",
            "price",
            F.col("median").alias("median_price"),
        )
        .withColumn("slipped_places", decimal_shift)
        .where(F.col("slipped_places") != 0)
        .withColumn("repaired_price", repaired_price)
        .where(F.abs(F.col("repaired_price") / F.col("median_price") - 1) <= tolerance)
    )


def find_duplicate_keys(archive: DataFrame) -> DataFrame:
    """Find duplicate ``(symbol, quote_time)`` keys and flag those with conflicting prices."""
    return (
        clean_ticks(archive)
        .groupBy("symbol", "quote_time")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
        .withColumn("conflicting", F.col("distinct_prices") > 1)
    )


def reconcile(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Reconcile the keyed table against each key's latest archived record, per symbol and day.

    Both inputs are unioned, so one aggregation by key matches them and selects the latest arrival.
    """
    keys = ("quote_time", "symbol")
    values = F.struct("price", "zone_name", "percent_change")
    arrival_order = F.struct("received_at", "tick_id").alias("arrival")
    combined = stored.select(*keys, values.alias("stored")).unionByName(
        filter_keyed_ticks(archive).select(
            *keys, values.alias("archived"), arrival_order
        ),
        allowMissingColumns=True,
    )
    stored_values = F.col("stored")
    archived_values = F.col("archived")
    return (
        combined.groupBy(*keys)
        .agg(
            F.max(stored_values).alias("stored"),
            F.max_by(archived_values, "arrival").alias("archived"),
        )
        .groupBy("symbol", utc_date("quote_time").alias("day"))
        .agg(
            F.count_if(stored_values == archived_values).alias("matching"),
            F.count_if(stored_values != archived_values).alias("differing"),
            F.count_if(archived_values.isNull()).alias("only_stored"),
            F.count_if(stored_values.isNull()).alias("only_archived"),
        )
    )


def distinct_counts(archive: DataFrame, precision: int = 15) -> DataFrame:
    """Count ticks and estimate distinct symbols and keys per arrival day, per week and overall.

    The ticks are scanned once into daily HyperLogLog sketches of ``2 ** precision`` buckets, which
    are merged for the longer periods. The default precision has a standard error of about 0.6%.
    """
    daily_sketches = (
        filter_keyed_ticks(archive)
        .groupBy(utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("symbol"), precision).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "quote_time"), precision).alias(
                "tick_keys"
            ),
        )
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("start"))
        for period, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("ticks").alias("ticks"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbols"),
            F.hll_sketch_estimate(F.hll_union_agg("tick_keys")).alias("tick_keys"),
        )
        .drop("start")
    )


def _explode_event_times(archive: DataFrame) -> DataFrame:
    """Explode each tick into two rows: true ``time`` (``clock`` 0) and exchange-shifted (1)."""
    valid_ticks = archive.where(
        F.col("quote_time").isNotNull() & is_known_zone("zone_name")
    )
    shifted_time = exchange_shifted(F.col("quote_time"), F.col("zone_name"))
    event_times = F.array(F.unix_seconds("quote_time"), F.unix_seconds(shifted_time))
    return valid_ticks.select(
        "zone_name",
        "received_at",
        "tick_id",
        F.posexplode(event_times).alias("clock", "time"),
    )
