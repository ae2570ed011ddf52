"""Tests for alerts, notifications, the audit log and the gap monitor across batches and restarts."""

import random
import time

import numpy as np
import pytest
from tests.rows import make_archive_df, timestamp_at, make_df, make_tick, values
from tickwarden.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tickwarden.operators.alerts import with_cooldown
from tickwarden.sinks.layouts import ALERTS, NOTIFICATIONS, FEED_GAPS
from tickwarden.sources.tables import read_table
from tickwarden.streaming.silence import start_gap_monitor


@pytest.mark.parametrize("pause", [1, 300, 3 * SECONDS_PER_DAY])
def test_cooldown_matches_reference_loop_across_day_boundaries(spark, pause):
    rng = random.Random(pause)
    seconds = [
        rng.randrange(8) * SECONDS_PER_DAY
        + 12 * SECONDS_PER_HOUR
        + rng.randrange(-900, 900)
        for _ in range(400)
    ]
    flagged_ticks = sorted(
        (make_tick(second, 1.0) for second in seconds), key=lambda tick: tick.quote_time
    )

    suppressed_counts, last_sent = {}, None
    for tick in flagged_ticks:
        if (
            last_sent is None
            or (tick.quote_time - last_sent.quote_time).total_seconds() >= pause
        ):
            suppressed_counts[tick.tick_id], last_sent = 0, tick
        else:
            suppressed_counts[last_sent.tick_id] += 1

    ticks_df = make_archive_df(flagged_ticks).select(
        "tick_id", "symbol", "quote_time", "price"
    )
    notifications_df = with_cooldown(ticks_df, make_df(NOTIFICATIONS.ddl, []), pause)
    assert dict(values(notifications_df, "tick_id", "held_back")) == suppressed_counts
