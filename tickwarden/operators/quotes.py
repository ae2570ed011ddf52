"""Convert between raw quote messages and typed ticks. All functions also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.functions.clock import exchange_shifted, is_epoch_seconds, is_known_zone
from tickwarden.functions.documents import is_valid_json, parse_records, decode_utf8
from tickwarden.functions.numbers import finite_or_null
from tickwarden.sources.schemas import (
    DETAILED_QUOTE,
    QUOTE_RESPONSE,
    QUOTE,
    QUOTES_PATH,
)

MESSAGE_ORIGIN = ("partition_id", "offset_no", "received_at")
QUOTE_ORIGIN = ("partition_id", "offset_no", "position")
TICK_COLUMNS = ("symbol", "price", "timestamp", "timestamp_utc", "percent_change")


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parse each valid quote into a tick with its source metadata, without deduplicating.

    A quote is valid if it has a symbol, a plausible timestamp and a known time zone. Non-finite
    numbers become null. Malformed payloads never fail the job; ``rejected_quotes`` returns the
    skipped records.

    Returns:
        ``MESSAGE_ORIGIN``, the 1-based ``position``, ``TICK_COLUMNS``, ``zone_name``,
        ``previous_close`` and the cumulative ``day_volume``.
    """
    quote = F.col("quote")
    quote_time = F.timestamp_seconds(quote["regularMarketTime"])
    exploded_quotes = F.posexplode(
        _parse_quotes(F.col("payload"), DETAILED_QUOTE)
    ).alias("index", "quote")
    return (
        messages.select(*MESSAGE_ORIGIN, exploded_quotes)
        .where(_rejection_reason().isNull())
        .select(
            *MESSAGE_ORIGIN,
            (F.col("index") + 1).alias("position"),
            quote["symbol"].alias("symbol"),
            finite_or_null(quote["regularMarketPrice"]).alias("price"),
            quote_time.alias("timestamp"),
            exchange_shifted(quote_time, quote["exchangeTimezoneName"]).alias(
                "timestamp_utc"
            ),
            finite_or_null(quote["regularMarketChangePercent"]).alias("percent_change"),
            quote["exchangeTimezoneName"].alias("zone_name"),
            finite_or_null(quote["regularMarketPreviousClose"]).alias("previous_close"),
            quote["regularMarketVolume"].alias("day_volume"),
        )
    )


def rejected_quotes(messages: DataFrame) -> DataFrame:
    """Return the records that ``parse_ticks`` skips, with the rejection reason and raw payload.

    Position 0 refers to the whole message (``no_payload``, ``not_json``, ``no_quotes``). Other
    positions refer to one quote in its result array (``no_symbol``, ``bad_time``, ``bad_zone``).
    """
    payload = F.col("payload")
    payload_bytes = F.coalesce(F.octet_length(payload), F.lit(0)).cast("long")
    message_error = (
        F.when(payload_bytes == 0, "no_payload")
        .when(~is_valid_json(decode_utf8(payload)), "not_json")
        .otherwise("no_quotes")
    )
    exploded_quotes = F.posexplode_outer(_parse_quotes(payload, QUOTE)).alias(
        "index", "quote"
    )
    reason = F.when(F.col("index").isNull(), message_error).otherwise(
        _rejection_reason()
    )
    return (
        messages.select(*MESSAGE_ORIGIN, payload, exploded_quotes)
        .where(_rejection_reason().isNotNull())
        .select(
            *MESSAGE_ORIGIN,
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
            reason.alias("reason"),
            payload_bytes.alias("payload_bytes"),
            payload,
        )
    )


def latest_quote_time(body: Column) -> Column:
    """Return the latest plausible quote timestamp in the JSON string ``body``, or null if none."""
    quote_times = parse_records(body, QUOTE, QUOTES_PATH)["regularMarketTime"]
    return F.timestamp_seconds(F.array_max(F.filter(quote_times, is_epoch_seconds)))


def encode_ticks(archive: DataFrame) -> DataFrame:
    """Serialize each archived tick, valid or not, as a message in the quote service's format."""
    quote = F.struct(
        "symbol",
        finite_or_null(F.col("price")).alias("regularMarketPrice"),
        F.unix_seconds("quote_time").alias("regularMarketTime"),
        F.col("zone_name").alias("exchangeTimezoneName"),
        finite_or_null(F.col("percent_change")).alias("regularMarketChangePercent"),
    )
    envelope = F.struct(F.struct(F.array(quote))).cast(QUOTE_RESPONSE)
    return archive.select(
        "received_at", F.to_json(envelope).cast("binary").alias("payload")
    )


def decode_unchecked(messages: DataFrame) -> DataFrame:
    """Decode ``encode_ticks`` output to its JSON ``value`` and quote fields, without validation."""
    payload_json = F.col("payload").cast("string")
    quotes = F.inline(
        F.from_json(payload_json, QUOTE_RESPONSE)["quoteResponse"]["result"]
    )
    return messages.select(payload_json.alias("value"), quotes).select(
        "value",
        "symbol",
        F.col("regularMarketPrice").alias("price"),
        F.timestamp_seconds("regularMarketTime").alias("quote_time"),
        F.col("exchangeTimezoneName").alias("zone_name"),
        F.col("regularMarketChangePercent").alias("percent_change"),
    )


def _parse_quotes(payload: Column, schema: StructType) -> Column:
    return parse_records(decode_utf8(payload), schema, QUOTES_PATH)


def _rejection_reason() -> Column:
    """Return the first validation error for a row's ``quote``, or null if it is valid."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return (
        F.when(F.col("quote.symbol").isNull(), "no_symbol")
        .when(
            is_false_or_null(is_epoch_seconds(F.col("quote.regularMarketTime"))),
            "bad_time",
        )
        .when(is_false_or_null(is_known_zone("quote.exchangeTimezoneName")), "bad_zone")
    )
