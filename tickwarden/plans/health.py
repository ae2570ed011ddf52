"""Data quality checks for polls, messages, archived ticks and the market registry."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators import (
    message_health,
    poll_health,
    registry_health,
    tick_health,
)
from tickwarden.operators.quotes import parse_ticks
from tickwarden.sources.tables import read_documents, read_table, read_tables


def market_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's per-minute poll coverage of market hours, and its off-hours polls."""
    return poll_health.session_coverage(
        *read_tables(spark, data_dir, "quote_polls", "markets")
    )


def market_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's polled days and flag non-trading days, when polling is unnecessary."""
    polls = read_documents(spark, data_dir, "quote_polls")
    return poll_health.idle_days(polls, read_table(spark, data_dir, "markets"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls for each symbol."""
    return poll_health.find_outages(read_table(spark, data_dir, "quote_polls"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing topic offsets, which the stream reader silently skips."""
    return message_health.find_offset_gaps(
        read_table(spark, data_dir, "quote_messages")
    )


def quote_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw quote fields and JSON types per day to expose drift a fixed schema would hide."""
    return message_health.schema_drift(
        read_documents(spark, data_dir, "quote_messages")
    )


def percent_change_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose percent change is inconsistent with their price and previous close."""
    ticks = parse_ticks(read_documents(spark, data_dir, "quote_messages"))
    return message_health.find_change_mismatches(ticks)


def feed_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery latency percentiles per market and day, for tuning the watermark delay."""
    return tick_health.delay_percentiles(
        *read_tables(spark, data_dir, "tick_archive", "markets")
    )


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks behind a global one-minute watermark, on true and exchange-shifted event time."""
    return tick_health.late_ticks(read_table(spark, data_dir, "tick_archive"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a feed repeats the same price for at least two minutes."""
    return tick_health.find_stale_price_runs(
        read_table(spark, data_dir, "tick_archive")
    )


def decimal_slip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with a misplaced decimal point and suggest a corrected price."""
    return tick_health.find_decimal_shifts(read_table(spark, data_dir, "tick_archive"))


def conflicting_tick_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tick keys and flag those with conflicting prices."""
    return tick_health.find_duplicate_keys(read_table(spark, data_dir, "tick_archive"))


def stored_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keyed table's matching, stale, extra and missing rows relative to the archive."""
    return tick_health.reconcile(
        *read_tables(spark, data_dir, "stored_ticks", "tick_archive")
    )


def distinct_quote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and keys per day, week and overall, for sizing the keyed table."""
    return tick_health.distinct_counts(read_table(spark, data_dir, "tick_archive"))


def symbol_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that are misspelled, unlisted, listed twice or never quoted."""
    return registry_health.audit_symbols(
        *read_tables(spark, data_dir, "tick_archive", "markets")
    )


def quote_zone_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time zones in a symbol's ticks that match none of the markets listing it."""
    return registry_health.find_timezone_mismatches(
        *read_tables(spark, data_dir, "tick_archive", "markets")
    )
