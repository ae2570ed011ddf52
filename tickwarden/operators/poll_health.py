"""Health checks for quote service polling. Duplicate poll records are counted once."""

from http import HTTPStatus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    hours_to_micros,
    micros_of_day,
    seconds_between,
)
from tickwarden.operators.markets import with_market_time
from tickwarden.operators.ordered import SlicedOrder, sample_split_points, first_in_run
from tickwarden.operators.quotes import latest_quote_time


def find_outages(polls: DataFrame) -> DataFrame:
    """Return runs of consecutive failed polls per symbol, with their causes and recovery times."""
    status = F.col("status_code")
    attempts = polls.select(
        "symbol",
        F.col("poll_id").alias("first_poll_id"),
        F.col("polled_at").alias("started_at"),
        F.col("polled_at").alias("ended_at"),
        (~status.eqNullSafe(HTTPStatus.OK)).cast("long").alias("failures"),
        status.isNull().cast("long").alias("timeouts"),
        status.eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS).cast("long").alias("throttled"),
    )
    is_failure = F.col("failures") > 0
    order = SlicedOrder(["symbol"], ["started_at", "first_poll_id"]).balanced(
        sample_split_points(attempts)
    )
    measures = {
        "started_at": F.min,
        "ended_at": F.max,
        "failures": F.sum,
        "timeouts": F.sum,
        "throttled": F.sum,
    }
    outages = order.runs(
        attempts.distinct(),
        lambda prev: is_failure == (prev("failures") > 0),
        {"first_poll_id": first_in_run, **measures},
        keep=is_failure,
    )
    recovered_at = F.col("followed_at").alias("recovered_at")
    return outages.select("first_poll_id", "symbol", *measures, recovered_at)


def session_coverage(polls: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute polling coverage per market, symbol and local date.

    Reports poll counts in and outside market hours, missed minutes and the longest gap. Gaps are
    computed within each minute and then across minutes, so no task sorts an entire session.
    """
    session_cols = ("market", "symbol", "local_date", "start_hour", "end_hour")
    distinct_polls = polls.select("poll_id", "symbol", "polled_at").distinct()
    poll_micros = F.when(F.col("is_open"), micros_of_day("local_clock")).alias("at")
    poll_counts = (
        with_market_time(distinct_polls, markets, "polled_at")
        .groupBy(*session_cols, poll_micros)
        .agg(F.count("*").alias("polls"))
        .withColumn(
            "minute", F.floor(F.col("at") / (SECONDS_PER_MINUTE * MICROS_PER_SECOND))
        )
    )
    minute_window = Window.partitionBy(*session_cols, "minute").orderBy("at")
    minute_stats = (
        poll_counts.withColumn("gap", F.col("at") - F.lag("at").over(minute_window))
        .groupBy(*session_cols, "minute")
        .agg(
            F.sum("polls").alias("polls"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.max("gap").alias("gap"),
        )
    )

    open_micros = hours_to_micros(F.col("start_hour"))
    close_micros = hours_to_micros(F.col("end_hour"))
    prev_poll_micros = F.lag("last_at").over(
        Window.partitionBy(*session_cols).orderBy("minute")
    )
    preceding_gap = F.col("first_at") - F.coalesce(prev_poll_micros, open_micros)
    longest_gap = F.greatest(
        F.max("gap"), close_micros - F.coalesce(F.max("last_at"), open_micros)
    )
    session_minutes = F.greatest(F.col("end_hour") - F.col("start_hour"), F.lit(0)) * 60
    is_open = F.col("minute").isNotNull()
    return (
        minute_stats.withColumn("gap", F.greatest("gap", preceding_gap))
        .groupBy(*session_cols)
        .agg(
            F.sum(F.when(is_open, F.col("polls")).otherwise(0)).alias("open_polls"),
            F.sum(F.when(~is_open, F.col("polls")).otherwise(0)).alias("closed_polls"),
            (session_minutes - F.count_if(F.col("first_at") < close_micros)).alias(
                "missed_minutes"
            ),
            F.when(open_micros <= close_micros, longest_gap / MICROS_PER_SECOND).alias(
                "longest_gap_seconds"
            ),
        )
        .drop("start_hour", "end_hour")
    )


def idle_days(
    polls: DataFrame, markets: DataFrame, max_age_seconds: int = 15 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Count market-hours polls that returned only stale quotes, per market and local date.

    The market-hours filter has no trading calendar, so on weekends and holidays the feed
    republishes the last close all day. ``is_idle`` is true when more than half of a day's quotes
    are older than ``max_age_seconds``.
    """
    quote_age = seconds_between(latest_quote_time(F.col("body")), "polled_at").alias(
        "age"
    )
    distinct_polls = polls.select(
        "poll_id", "symbol", "polled_at", quote_age
    ).distinct()
    return (
        with_market_time(distinct_polls, markets, "polled_at")
        .where("is_open")
        .groupBy("market", "local_date")
        .agg(
            F.count("*").alias("polls"),
            F.count("age").alias("quoted"),
            F.count_if(F.col("age") > max_age_seconds).alias("stale"),
        )
        .withColumn("is_idle", 2 * F.col("stale") > F.col("quoted"))
    )
