"""Heartbeat helpers for advancing event time in streaming tests."""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import Tick, make_tick

_HEARTBEAT_SYMBOL = "^PULSE"


def make_heartbeat(offset_seconds: int, **overrides) -> Tick:
    """Build a tick with a dedicated symbol, used only to advance the stream's event time."""
    return make_tick(offset_seconds, 1.0, symbol=_HEARTBEAT_SYMBOL, **overrides)


def drop_heartbeats(df: DataFrame) -> DataFrame:
    return df.where(F.col("symbol") != _HEARTBEAT_SYMBOL)
