"""Tests for the time, text and sample statistics column expressions."""

import random
import statistics
from datetime import date, datetime, timezone
from functools import partial

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import (
    INFINITY,
    NAN,
    NOON,
    timestamp_at,
    evaluate_column_function,
    make_df,
    values,
)
from tickwarden.functions import clock
from tickwarden.functions.moments import (
    merge_moments,
    aggregate_moments,
    sample_statistics,
)
from tickwarden.functions.numbers import finite_or_null
from tickwarden.functions.text import (
    format_alert,
    format_audit_prefix,
    format_audit_line,
    plain_decimal,
)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_exchange_shift_reinterprets_utc_as_local_time(spark):
    zones = [
        "America/New_York",
        "Asia/Kolkata",
        "Asia/Tokyo",
        "Asia/Shanghai",
        "Europe/Berlin",
    ]
    shifted = evaluate_column_function(
        lambda zone: clock.exchange_shifted(F.lit(NOON), zone), "string", zones
    )
    assert shifted == [
        timestamp_at(hours * clock.SECONDS_PER_HOUR) for hours in (5, -5.5, -9, -8, -1)
    ]


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    gap_time = utc(2025, 3, 9, 2, 30)
    overlap_time = utc(2024, 11, 3, 1, 30)
    shift_timestamp = partial(clock.exchange_shifted, zone=F.lit("America/New_York"))
    assert evaluate_column_function(
        shift_timestamp, "timestamp", [gap_time, overlap_time]
    ) == [
        utc(2025, 3, 9, 7, 30),
        utc(2024, 11, 3, 5, 30),
    ]


def test_is_known_zone_accepts_only_exact_iana_names(spark):
    known = ["UTC", "Asia/Tokyo", "Asia/Calcutta", "Etc/GMT+5", "EST"]
    unknown = [
        "asia/tokyo",
        " UTC",
        "",
        "PST",
        "+09:00",
        "Z",
        "GMT+9",
        "SystemV/EST5",
        "Mars/Base",
    ]
    actual = evaluate_column_function(
        lambda _: clock.is_known_zone("input"), "string", known + unknown
    )
    assert actual == [True] * len(known) + [False] * len(unknown)


def test_timestamps_round_down_before_and_after_epoch(spark):
    timestamps = [utc(1969, 12, 31, 23, 59, 59, 500_000), utc(2025, 1, 15, 0, 4, 59)]
    floored = evaluate_column_function(
        partial(clock.floor_time, seconds=300), "timestamp", timestamps
    )
    assert floored == [utc(1969, 12, 31, 23, 55), utc(2025, 1, 15)]
    dates = evaluate_column_function(clock.utc_date, "timestamp", timestamps)
    assert dates == [date(1969, 12, 31), date(2025, 1, 15)]


def test_non_finite_numbers_become_null(spark):
    numbers = [0.0, -1.5, NAN, INFINITY, -INFINITY, None]
    assert evaluate_column_function(finite_or_null, "double", numbers) == [
        0.0,
        -1.5,
        None,
        None,
        None,
        None,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(numbers=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
@example(
    numbers=[
        70.0,
        12.345,
        0.0005,
        -0.0001,
        0.0,
        1e7,
        12345678.9,
        2e-3,
        1e22,
        2e23,
        5e-324,
    ]
)
def test_plain_decimal_uses_shortest_positional_notation(spark, numbers):
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate_column_function(plain_decimal, "double", numbers) == expected


def test_formats_alerts_and_audit_lines(spark):
    schema_ddl = (
        "symbol string, price double, timestamp timestamp, timestamp_utc timestamp"
    )
    df = make_df(
        f"{schema_ddl}, percent_change double",
        [("^A", 4000.0, NOON, timestamp_at(18_000), None)],
    )
    assert values(
        df.select(
            format_alert(), format_audit_line(format_audit_prefix(), F.lit(False))
        )
    ) == [
        (
            "Anomaly detected: ^A at 2025-01-15 12:00:00 with price 4000.0",
            "Symbol: ^A, Price: 4000.0, Timestamp: 2025-01-15 12:00:00, "
            "Timestamp UTC: 2025-01-15 17:00:00, Percent Change: None, Is Anomaly: False",
        )
    ]


@pytest.mark.parametrize("level", [0.0, 100.0, 1e7])
def test_merged_moments_are_numerically_stable_across_price_levels(spark, level):
    rng = random.Random(1)
    prices = [level + rng.gauss(0, 0.01) for _ in range(200)]
    rows = [(rng.randrange(7), price) for price in prices] + [(99, None)]
    partial_moments_df = (
        make_df("part int, price double", rows)
        .groupBy("part")
        .agg(*aggregate_moments(F.col("price")))
    )
    merged_stats = (
        partial_moments_df.agg(*merge_moments()).select(*sample_statistics()).first()
    )

    assert merged_stats.prices == len(prices)
    assert merged_stats.avg_price == pytest.approx(statistics.fmean(prices), rel=1e-12)
    assert merged_stats.stddev_price == pytest.approx(
        statistics.stdev(prices), rel=1e-6
    )
