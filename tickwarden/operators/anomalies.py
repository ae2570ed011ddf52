"""Reports on anomalies found in the tick archive by the z-score detector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    SECONDS_PER_DAY,
    period_number,
    period_start,
    add_seconds,
)
from tickwarden.operators.markets import (
    join_markets,
    with_market_time,
    join_markets_or_unlisted,
)
from tickwarden.operators.ordered import (
    SlicedOrder,
    sample_split_points,
    assign_overlapping_blocks,
    row_number,
)
from tickwarden.operators.scoring import flagged_ticks, score_slides
from tickwarden.operators.sizing import join_stored, salted_join
from tickwarden.operators.ticks import (
    clean_ticks,
    filter_keyed_ticks,
    filter_finite_ticks,
)
from tickwarden.settings import DEFAULT_DETECTOR, DetectorSettings
from tickwarden.storage import materialize


def find_anomalies(
    archive: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Return flagged ticks with their ``z_score``, using event-time windows on ``quote_time``."""
    return flagged_ticks(clean_ticks(archive), "quote_time", settings)


def build_anomaly_feed(flagged: DataFrame, markets: DataFrame) -> DataFrame:
    """Join flagged ticks to their markets and rank them by ``recency`` per market, newest first."""
    market_ticks = join_markets_or_unlisted(flagged, markets)
    feed = market_ticks.select(
        "market", "tick_id", "symbol", "quote_time", "price", "z_score"
    )
    sort_keys = {
        "age": -F.unix_seconds("quote_time"),
        "id_rank": F.bitwise_not("tick_id"),
    }
    keyed_feed = materialize(feed, "anomaly-feed").withColumns(sort_keys)
    order = SlicedOrder(["market"], list(sort_keys)).balanced(
        sample_split_points(keyed_feed)
    )
    return order.scan(keyed_feed, recency=row_number()).select(*feed.columns, "recency")


def sessionize_anomalies(flagged: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Group each symbol's flagged ticks into sessions with gaps of at most ``gap_seconds``."""
    # Ticks in a gap-sized period always share a session, so pre-aggregate them before sorting.
    period = period_number("quote_time", gap_seconds).alias("period")
    period_stats = flagged.groupBy("symbol", period).agg(
        F.min("quote_time").alias("started_at"),
        F.max("quote_time").alias("ended_at"),
        F.count("*").alias("flags"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.max(F.abs("z_score")).alias("peak_score"),
    )
    order = SlicedOrder(
        ["symbol"], ["started_at"], period_number("started_at", SECONDS_PER_DAY)
    )
    return order.runs(
        period_stats,
        lambda previous: F.col("started_at")
        <= add_seconds(previous("ended_at"), gap_seconds),
        {
            "started_at": F.min,
            "ended_at": F.max,
            "flags": F.sum,
            "low_price": F.min,
            "high_price": F.max,
            "peak_score": F.max,
        },
    ).drop("followed_at")


def market_rollup(
    archive: DataFrame, flagged: DataFrame, markets: DataFrame
) -> DataFrame:
    """Count ticks and anomalies by market, local date and symbol, with subtotals and a grand total."""
    group_cols = ("market", "local_date", "symbol")
    symbol_counts = (
        with_market_time(_union_count_rows(archive, flagged), markets, "quote_time")
        .groupBy(*group_cols)
        .agg(*_count_aggregates())
        .withColumn("flagged_symbol", F.when(F.col("flagged") > 0, F.col("symbol")))
    )
    levels = F.lit(["symbol", "day", "market", "total"])
    return (
        symbol_counts.rollup(*group_cols)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            *_count_aggregates(),
            F.count_distinct("flagged_symbol").alias("flagged_symbols"),
        )
        .withColumn("anomaly_rate", F.col("flagged") / F.col("ticks"))
        .select(
            "level", *group_cols, "ticks", "flagged", "flagged_symbols", "anomaly_rate"
        )
    )


def market_totals(
    archive: DataFrame, flagged: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return total and flagged tick counts for every market, including markets with no ticks."""
    symbol_counts = (
        _union_count_rows(archive, flagged).groupBy("symbol").agg(*_count_aggregates())
    )
    totals = (
        join_markets(symbol_counts, markets).groupBy("market").agg(*_count_aggregates())
    )
    return markets.select("market").join(totals, "market", "left").fillna(0)


def detect_market_shocks(
    archive: DataFrame,
    markets: DataFrame,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    min_symbols: int = 2,
    min_fraction: float = 0.25,
) -> DataFrame:
    """Find slides where enough of a market's quoted symbols are flagged to rule out a bad quote."""
    slides = score_slides(filter_finite_ticks(archive, "price"), "quote_time", settings)
    slide_start = period_start(F.col("slide"), settings.slide_seconds).alias(
        "minute_start"
    )
    threshold = F.greatest(F.lit(min_symbols), min_fraction * F.col("quoted_symbols"))
    return (
        join_markets(slides, markets)
        .groupBy("market", slide_start)
        .agg(
            F.count("*").alias("quoted_symbols"),
            F.count_if(F.col("flagged_up") | F.col("flagged_down")).alias(
                "flagged_symbols"
            ),
            F.count_if("flagged_up").alias("up_symbols"),
            F.count_if("flagged_down").alias("down_symbols"),
        )
        .where(F.col("flagged_symbols") >= threshold)
    )


def check_price_reversion(
    archive: DataFrame, flagged: DataFrame, horizon_seconds: int = 300
) -> DataFrame:
    """Return the last price within the horizon before and after each anomaly, and whether it reverted.

    Ticks are bucketed by ``horizon_seconds``; only each anomaly's own and adjacent buckets are sorted.
    """
    second = F.unix_seconds("quote_time").alias("second")
    anomalies = materialize(
        flagged.select("tick_id", "symbol", "price", second), "anomalies"
    )
    period = F.floor(F.col("second") / horizon_seconds)
    nearby_periods = anomalies.select(
        "symbol", F.explode(F.sequence(period - 1, period + 1)).alias("period")
    )
    ticks = filter_finite_ticks(archive, "price")
    ticks = ticks.withColumn("period", period_number("quote_time", horizon_seconds))
    closes = (
        join_stored(
            ticks,
            materialize(nearby_periods.distinct(), "periods"),
            ["period", "symbol"],
        )
        .groupBy("symbol", second)
        .agg(F.max_by("price", "tick_id").alias("close"))
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("second")
    lookahead_window = block_window.rangeBetween(
        Window.unboundedPreceding, horizon_seconds
    )
    has_before = F.lag("second").over(block_window) >= F.col("second") - horizon_seconds
    has_after = F.last("second").over(lookahead_window) > F.col("second")
    surrounding_prices = (
        assign_overlapping_blocks(
            closes, "second", SECONDS_PER_DAY, horizon_seconds, horizon_seconds
        )
        .withColumns(
            {
                "price_before": F.when(has_before, F.lag("close").over(block_window)),
                "price_after": F.when(
                    has_after, F.last("close").over(lookahead_window)
                ),
            }
        )
        .where("in_own_block")
    )

    def distance_to(price_col: str) -> Column:
        return F.abs(F.col("price_after") - F.col(price_col))

    reverted = (distance_to("price_before") < distance_to("price")).alias("reverted")
    return salted_join(anomalies, surrounding_prices, ["second", "symbol"]).select(
        "tick_id", "symbol", "price", "price_before", "price_after", reverted
    )


def _union_count_rows(archive: DataFrame, flagged: DataFrame) -> DataFrame:
    """Union ticks and anomalies with indicator columns, so both can be counted without a join."""

    def to_count_rows(df: DataFrame, tick_count: int, flagged_count: int) -> DataFrame:
        counts = {"ticks": F.lit(tick_count), "flagged": F.lit(flagged_count)}
        return df.select("symbol", "quote_time").withColumns(counts)

    return to_count_rows(filter_keyed_ticks(archive), 1, 0).unionByName(
        to_count_rows(flagged, 0, 1)
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("ticks", "flagged")]
