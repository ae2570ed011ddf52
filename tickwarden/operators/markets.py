"""Market registry lookups for symbol listings and trading hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import to_local_time, utc_date, within_hours
from tickwarden.functions.documents import is_valid_json
from tickwarden.operators.sizing import broadcast_if_small

UNLISTED = "(unlisted)"


def explode_registry_entries(markets: DataFrame) -> DataFrame:
    """Explode each market's symbol list into rows with trading hours, keeping duplicates."""
    return _explode_symbols(markets, F.col("indices"))


def distinct_listings(markets: DataFrame) -> DataFrame:
    """Return one row per market and distinct listed symbol, with the market's trading hours."""
    return _explode_symbols(markets, F.array_distinct("indices"))


def join_markets(df: DataFrame, markets: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row once to every ``market`` listing its symbol; left joins keep unmatched rows."""
    listings = distinct_listings(markets).select("symbol", "market")
    return df.join(broadcast_if_small(listings), "symbol", how)


def join_markets_or_unlisted(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Join as in ``join_markets``, setting ``market`` to ``UNLISTED`` for unmatched symbols."""
    return join_markets(df, markets, "left").fillna({"market": UNLISTED})


def with_market_time(df: DataFrame, markets: DataFrame, time_col: str) -> DataFrame:
    """Join markets, adding trading hours, ``local_clock``, ``local_date`` and ``is_open``."""
    return _with_local_time(
        df.join(broadcast_if_small(distinct_listings(markets)), "symbol"), time_col
    )


def filter_market_hours_polls(polls: DataFrame, markets: DataFrame) -> DataFrame:
    """Keep polls made while at least one market listing their symbol was open."""
    listings = broadcast_if_small(
        distinct_listings(markets).withColumnRenamed("symbol", "listed")
    )
    local_time = to_local_time("polled_at", F.col("timezone"))
    is_open = within_hours(local_time, F.col("start_hour"), F.col("end_hour"))
    return polls.join(
        listings, (F.col("symbol") == F.col("listed")) & is_open, "left_semi"
    )


def gate_polls(polls: DataFrame, markets: DataFrame) -> DataFrame:
    """Return polls made during trading hours, once per matching registry entry.

    A symbol listed twice is polled twice, so unlike other lookups this keeps duplicate entries.
    """
    joined = polls.join(broadcast_if_small(explode_registry_entries(markets)), "symbol")
    return (
        _with_local_time(joined, "polled_at")
        .where("is_open")
        .select("market", *polls.columns)
    )


def build_poll_messages(polls: DataFrame, markets: DataFrame) -> DataFrame:
    """Build messages to publish from the unmodified JSON bodies of polls that pass ``gate_polls``.

    Expects deduplicated ``polls``. The HTTP status is ignored so that consumers also receive the
    service's JSON error responses.
    """
    json_polls = polls.where(is_valid_json(F.col("body")))
    return gate_polls(json_polls, markets).select(
        F.col("polled_at").alias("received_at"),
        F.col("body").cast("binary").alias("payload"),
    )


def _explode_symbols(markets: DataFrame, symbols: Column) -> DataFrame:
    symbol = F.explode(F.array_compact(symbols)).alias("symbol")
    return markets.select("market", "timezone", "start_hour", "end_hour", symbol)


def _with_local_time(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        "local_clock", to_local_time(time_col, F.col("timezone"))
    ).withColumns(
        {
            "local_date": utc_date("local_clock"),
            "is_open": within_hours(
                "local_clock", F.col("start_hour"), F.col("end_hour")
            ),
        }
    )
