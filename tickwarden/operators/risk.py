"""Price risk metrics: realized volatility, tail quantiles and drawdowns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import seconds_between
from tickwarden.operators.ordered import SLICE, SlicedOrder, previous, running_max
from tickwarden.operators.prices import minute_returns
from tickwarden.operators.scoring import score_ticks
from tickwarden.operators.ticks import (
    TICK_ORDER,
    clean_ticks,
    tick_order,
    filter_priced_ticks,
)
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings
from tickwarden.storage import materialize

TAIL_FRACTIONS = {"q01": 0.01, "q05": 0.05, "q95": 0.95, "q99": 0.99}


def daily_returns(archive: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of minute returns per symbol and UTC ``day``."""
    log_return = F.col("log_return")
    return (
        minute_returns(archive)
        .groupBy("symbol", "epoch_day")
        .agg(
            F.count("*").alias("returns"),
            F.sum(log_return).alias("return_sum"),
            F.sum(log_return * log_return).alias("square_sum"),
        )
        .withColumn("day", F.date_from_unix_date(F.col("epoch_day").cast("int")))
    )


def realized_volatility(archive: DataFrame, rolling_days: int = 5) -> DataFrame:
    """Compute daily volatility per symbol and its rolling root mean square over trading days."""
    rolling_window = (
        Window.partitionBy("symbol").orderBy("day").rowsBetween(1 - rolling_days, 0)
    )
    return daily_returns(archive).select(
        "symbol",
        "day",
        "returns",
        F.sqrt("square_sum").alias("volatility"),
        F.sqrt(F.avg("square_sum").over(rolling_window)).alias("rolling_volatility"),
    )


def tail_quantiles(
    archive: DataFrame,
    probabilities: Mapping[str, float] = TAIL_FRACTIONS,
    max_gap_seconds: int = 300,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of tick-to-tick returns per symbol, with rank error ``1 / accuracy``."""
    ticks = filter_priced_ticks(archive).select("symbol", *TICK_ORDER, "price")
    order = tick_order(archive)
    with_previous = order.scan(ticks, before=previous(F.struct("quote_time", "price")))
    tick_return = F.col("price") / F.col("before.price") - 1
    quantiles = F.percentile_approx(tick_return, list(probabilities.values()), accuracy)
    return (
        with_previous.where(
            seconds_between("before.quote_time", "quote_time") <= max_gap_seconds
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("moves"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def drawdowns(
    archive: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery time, excluding anomalous ticks."""
    scored_ticks = score_ticks(clean_ticks(archive), "quote_time", settings)
    valid_ticks = scored_ticks.where(~F.col("is_anomaly") & (F.col("price") > 0))
    order = tick_order(archive)
    local_drawdowns = materialize(_slice_drawdowns(valid_ticks, order), "descents")

    with_peaks = order.scan(local_drawdowns, peak_price=running_max(F.col("top")))
    drawdown = 1 - F.col("bottom.price") / F.col("peak_price")
    trough = F.struct(*[F.col("bottom")[name].alias(name) for name in TICK_ORDER])
    candidate = F.struct(
        drawdown.alias("drawdown"), "peak_price", trough.alias("trough")
    )
    max_drawdowns = with_peaks.groupBy("symbol").agg(
        F.min_by(candidate, F.struct(-drawdown, trough)).alias("worst")
    )

    local_high = F.col("top")
    peak_price = F.col("worst.peak_price")
    is_recovery = (local_high >= peak_price) & (
        F.struct(*TICK_ORDER) > F.col("worst.trough")
    )
    # Replicate each symbol's maximum drawdown per slice to avoid join skew on hot symbols.
    sliced = order.sliced(local_drawdowns)
    replicated_drawdowns = (
        sliced.select(SLICE, "symbol").distinct().join(max_drawdowns, "symbol")
    )
    return (
        sliced.join(replicated_drawdowns, [SLICE, "symbol"])
        .groupBy("symbol", "worst")
        .agg(
            F.min(F.when(local_high == peak_price, F.col("quote_time"))).alias(
                "peak_at"
            ),
            F.min(F.when(is_recovery, F.col("quote_time"))).alias("recovered_at"),
        )
        .select(
            "symbol",
            "worst.drawdown",
            "worst.peak_price",
            "peak_at",
            F.col("worst.trough.quote_time").alias("trough_at"),
            "recovered_at",
        )
    )


def _slice_drawdowns(ticks: DataFrame, order: SlicedOrder) -> DataFrame:
    """Return each tick that sets or matches its slice's running high, with the subsequent low.

    ``bottom`` is the earliest lowest-priced tick before the next high. Every peak and recovery is
    one of these highs and every trough is one of these lows, so this much smaller result is
    sufficient to compute drawdowns.
    """
    cumulative_window = order.inside_slice().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    price_point = F.struct("price", *TICK_ORDER)
    return (
        order.sliced(ticks.select("symbol", *TICK_ORDER, "price"))
        .withColumn("high", F.max(price_point).over(cumulative_window))
        .groupBy(SLICE, "symbol", "high")
        .agg(F.min(price_point).alias("bottom"))
        .select("symbol", "high.*", "bottom")
        .withColumnRenamed("price", "top")
    )
