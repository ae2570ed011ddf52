"""Batch plans that move quotes and ticks between polls, messages and tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.text import format_utc_timestamp
from tickwarden.jobs import ticks as jobs
from tickwarden.operators.arrivals import arrival_batches
from tickwarden.operators.markets import gate_polls, with_market_time
from tickwarden.operators.quotes import QUOTE_ORIGIN, decode_unchecked
from tickwarden.plans.scratch import new_append_table, new_keyed_table
from tickwarden.sinks.layouts import TICKS
from tickwarden.sources.streams import FolderTopic
from tickwarden.sources.tables import read_documents, read_table, read_tables
from tickwarden.storage import new_scratch_path


def market_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time and open status for each distinct poll and market listing its symbol.

    The open status determines whether the poll is published.
    """
    polls, markets = read_tables(spark, data_dir, "quote_polls", "markets")
    distinct_polls = polls.select("poll_id", "symbol", "polled_at").distinct()
    return with_market_time(distinct_polls, markets, "polled_at").select(
        "market",
        *distinct_polls.columns,
        format_utc_timestamp("local_clock").alias("local_time"),
        "is_open"
    )


def market_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll once per registry entry whose market is open, as the feed publishes it.

    Duplicate registry entries produce duplicate rows.
    """
    polls, markets = read_tables(spark, data_dir, "quote_polls", "markets")
    return gate_polls(polls.drop("body").distinct(), markets)


def quote_tick_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed tick table from the raw messages."""
    table = new_append_table(spark)
    jobs.extract_ticks(read_documents(spark, data_dir, "quote_messages"), table)
    return table.read()


def quote_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages and quotes that the detector would silently drop."""
    table = new_append_table(spark)
    jobs.quarantine_rejects(read_documents(spark, data_dir, "quote_messages"), table)
    return table.read().select(*QUOTE_ORIGIN, "reason", "payload_bytes")


def tick_replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as quote messages and return them with their decoded fields."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    jobs.replay_archive(read_table(spark, data_dir, "tick_archive"), topic)
    return decode_unchecked(topic.read(spark))


def tick_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into the stored ticks in arrival order and return the result."""
    stored_ticks, archive = read_tables(spark, data_dir, "stored_ticks", "tick_archive")
    table = new_keyed_table(spark, TICKS)
    table.upsert_unique(stored_ticks)
    jobs.upsert_tick_batches(arrival_batches(archive, "received_at", 3), table)
    return table.read()
