"""Data quality checks on the quote topic: offset gaps, schema drift and inconsistent quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.clock import utc_date
from tickwarden.functions.documents import infer_field_types, decode_utf8
from tickwarden.operators.ordered import SlicedOrder, previous
from tickwarden.operators.quotes import MESSAGE_ORIGIN, QUOTE_ORIGIN
from tickwarden.sources.schemas import QUOTE, QUOTES_PATH
from tickwarden.storage import materialize

# Offsets are unique within a partition, so a slice holds at most 2 ** 16 messages.
_SLICE_BITS = 16


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    offsets = messages.select(*MESSAGE_ORIGIN)
    order = SlicedOrder(
        ["partition_id"], ["offset_no"], F.shiftright("offset_no", _SLICE_BITS)
    )
    with_previous = order.scan(
        offsets, before=previous(F.struct("offset_no", "received_at"))
    )
    prev_offset = F.col("before.offset_no")
    offset = F.col("offset_no")
    return with_previous.where(offset - prev_offset > 1).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        F.col("before.received_at").alias("before_at"),
        F.col("received_at").alias("after_at"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count raw quotes by arrival date, field and JSON type.

    Quotes have few distinct schemas, so they are counted by schema before exploding into fields.
    """
    quote_schema = F.explode(
        infer_field_types(decode_utf8(F.col("payload")), QUOTES_PATH)
    ).alias("shape")
    quotes = messages.select(
        utc_date("received_at").alias("received_day"), quote_schema
    )
    schema_counts = materialize(
        quotes.groupBy("received_day", "shape").count(), "quote-shapes"
    )
    daily_totals = schema_counts.groupBy("received_day").agg(
        F.sum("count").alias("total")
    )
    group_cols = ("received_day", "field", "json_type")
    return (
        schema_counts.select("received_day", "count", F.inline("shape"))
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("quotes"))
        .join(daily_totals, "received_day")
        .select(
            *group_cols,
            "quotes",
            (F.col("quotes") / F.col("total")).alias("share"),
            F.col("field").isin(QUOTE.names).alias("declared"),
        )
    )


def find_change_mismatches(ticks: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return parsed quotes whose percent change is inconsistent with price and previous close."""
    implied_change = 100 * (F.try_divide("price", "previous_close") - 1)
    return (
        ticks.where(F.col("previous_close") > 0)
        .select(
            *QUOTE_ORIGIN,
            "symbol",
            F.col("percent_change").alias("reported"),
            implied_change.alias("implied"),
        )
        .where(F.abs(F.col("reported") - F.col("implied")) > tolerance)
    )
