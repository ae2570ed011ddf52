"""Explicit schemas for the raw tables and the JSON documents they contain."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Field names in the quote API response: {"quoteResponse": {"result": [quote, ...]}}.
QUOTES_PATH = ("quoteResponse", "result")
QUOTE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("regularMarketPrice", DoubleType()),
        StructField("regularMarketTime", LongType()),
        StructField("exchangeTimezoneName", StringType()),
        StructField("regularMarketChangePercent", DoubleType()),
    ]
)
QUOTE_RESPONSE = StructType().add(
    "quoteResponse", StructType().add("result", ArrayType(QUOTE))
)

# The quote schema plus two fields used by the volume panel and the feed checks.
DETAILED_QUOTE = StructType(
    [
        *QUOTE.fields,
        StructField("regularMarketPreviousClose", DoubleType()),
        StructField("regularMarketVolume", LongType()),
    ]
)

# One observation in the statistics API response: [metadata, [observation, ...]].
OBSERVATION = StructType(
    [StructField("date", StringType()), StructField("value", DoubleType())]
)

MARKETS = "market string, timezone string, start_hour int, end_hour int, indices array<string>"
QUOTE_POLLS = (
    "poll_id bigint, symbol string, polled_at timestamp, status_code int, body string"
)
QUOTE_MESSAGES = (
    "partition_id bigint, offset_no bigint, received_at timestamp, payload binary"
)
TICK_ARCHIVE = (
    "tick_id bigint, symbol string, quote_time timestamp, price double, zone_name string, "
    "percent_change double, received_at timestamp"
)
STORED_TICKS = "symbol string, quote_time timestamp, price double, zone_name string, percent_change double"
TICK_LABELS = "tick_id bigint, confirmed boolean"
COUNTRIES = "country string, country_name string"
INDICATOR_CATALOG = "indicator_id string, title string"
INDICATOR_RESPONSES = (
    "response_id bigint, country string, indicator_id string, fetched_at timestamp, "
    "status_code int, body string"
)

RAW_TABLE_SCHEMAS = {
    "markets": MARKETS,
    "quote_polls": QUOTE_POLLS,
    "quote_messages": QUOTE_MESSAGES,
    "tick_archive": TICK_ARCHIVE,
    "stored_ticks": STORED_TICKS,
    "tick_labels": TICK_LABELS,
    "countries": COUNTRIES,
    "indicator_catalog": INDICATOR_CATALOG,
    "indicator_responses": INDICATOR_RESPONSES,
}
