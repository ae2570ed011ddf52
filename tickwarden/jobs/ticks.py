"""Batch jobs that move ticks between messages and tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickwarden.operators.prices import build_bars
from tickwarden.operators.quotes import (
    QUOTE_ORIGIN,
    TICK_COLUMNS,
    encode_ticks,
    parse_ticks,
    rejected_quotes,
)
from tickwarden.operators.ticks import filter_keyed_ticks
from tickwarden.sinks.layouts import AppendTable, KeyedTable
from tickwarden.sources.streams import Topic


def extract_ticks(messages: DataFrame, table: AppendTable) -> None:
    """Append the ticks in ``messages`` to ``table``, each with its source message and position."""
    table.append(parse_ticks(messages).select(*QUOTE_ORIGIN, *TICK_COLUMNS))


def quarantine_rejects(messages: DataFrame, table: AppendTable) -> None:
    """Append records skipped by ``extract_ticks`` to ``table``, with the reason and payload."""
    table.append(rejected_quotes(messages))


def upsert_tick_batches(batches: Iterable[DataFrame], table: KeyedTable) -> None:
    """Upsert archived tick batches into a ``TICKS`` table, keeping the latest arrival per key."""
    for batch in batches:
        table.upsert(filter_keyed_ticks(batch), ["received_at", "tick_id"])


def replay_archive(archive: DataFrame, topic: Topic) -> None:
    """Publish every archived tick as a quote message to run the detector on historical data."""
    topic.publish(encode_ticks(archive))


def store_bars(archive: DataFrame, table: AppendTable) -> None:
    """Append price bars at every resolution to ``table``. Expects complete UTC days of ticks."""
    table.append(build_bars(archive))
