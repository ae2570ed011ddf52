"""Streaming jobs that deduplicate raw quotes and track the latest quote per symbol."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.operators.quotes import QUOTE_ORIGIN, parse_ticks
from tickwarden.sinks.layouts import KeyedTable
from tickwarden.sources.streams import StreamSource
from tickwarden.streaming.runtime import StreamRun


def start_distinct_quotes(
    run: StreamRun, messages: StreamSource, table: KeyedTable
) -> StreamingQuery:
    """Write deduplicated quotes to a ``DISTINCT_QUOTES`` table. Corrections count as new quotes.

    The target table is the job's only state, so duplicates are detected however late they arrive.
    """
    # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which arrives first.
    numeric_cols = [
        (F.col(name) + 0.0).alias(name) for name in ("price", "percent_change")
    ]
    quotes = parse_ticks(run.read(messages)).select(
        "symbol", "timestamp", *numeric_cols
    )
    return run.deliver(
        quotes, lambda batch_df: table.upsert_unique(table.unknown(batch_df))
    )


def start_latest_quotes(
    run: StreamRun, messages: StreamSource, table: KeyedTable
) -> StreamingQuery:
    """Maintain a ``LATEST_QUOTES`` table with each symbol's latest price and quote count.

    State is one row per symbol. Batches write totals, not increments, so replays are idempotent.
    """
    priced_ticks = parse_ticks(run.read(messages)).where(F.col("price").isNotNull())
    recency_key = F.struct(
        "timestamp", "received_at", *QUOTE_ORIGIN, "price", "percent_change"
    )
    latest_quotes = (
        priced_ticks.groupBy("symbol")
        .agg(F.max(recency_key).alias("newest"), F.count("*").alias("quotes"))
        .select(
            "symbol",
            "newest.timestamp",
            "newest.price",
            "newest.percent_change",
            "quotes",
        )
    )
    return run.deliver(latest_quotes, table.upsert_unique, output_mode="update")
