"""Tests for filtering quote polls by market hours before publishing."""

from datetime import datetime, timedelta, timezone

from tests.rows import NOON, make_df, values
from tickwarden.operators.markets import join_markets, gate_polls, build_poll_messages
from tickwarden.sources import schemas
from tickwarden.sources.defaults import MARKETS, create_default_markets_df

SUNDAY = datetime(2023, 1, 1, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)


def polls(*times, symbols=("^A",), bodies=("{}",)):
    rows = [
        (1, symbol, time, 500, body)
        for time in times
        for symbol in symbols
        for body in bodies
    ]
    return make_df(schemas.QUOTE_POLLS, rows)


def make_market_df(zone="UTC", start=9, end=17, indices=("^A",)):
    return make_df(schemas.MARKETS, [("Testland", zone, start, end, indices)])


def test_market_hours_have_exact_inclusive_bounds_even_on_sunday(spark):
    opens_at = SUNDAY.replace(hour=9)
    closes_at = SUNDAY.replace(hour=17)
    filtered_df = gate_polls(
        polls(
            opens_at - ONE_MICROSECOND, opens_at, closes_at, closes_at + ONE_MICROSECOND
        ),
        make_market_df(),
    )
    assert values(filtered_df, "polled_at") == [opens_at, closes_at]


def test_market_hours_follow_daylight_saving_time(spark):
    before_dst, during_dst = (
        datetime(2025, 3, day, 13, 30, tzinfo=timezone.utc) for day in (8, 9)
    )
    filtered_df = gate_polls(
        polls(before_dst, during_dst), make_market_df("America/New_York")
    )
    assert values(filtered_df, "polled_at") == [during_dst]


def test_market_with_start_after_end_is_never_open(spark):
    hourly_polls = polls(*[SUNDAY.replace(hour=hour) for hour in range(24)])
    assert gate_polls(hourly_polls, make_market_df(start=22, end=3)).isEmpty()


def test_duplicate_listing_is_published_twice_but_joined_once(spark):
    market_df = make_market_df(indices=("^A", "^A"))
    polls_df = polls(NOON, symbols=("^A", "^a", "^B"))
    assert values(gate_polls(polls_df, market_df), "symbol") == ["^A", "^A"]
    assert values(join_markets(polls_df, market_df), "symbol") == ["^A"]


def test_json_body_is_published_unchanged_regardless_of_http_status(spark):
    # The malformed bodies are synthetic.
    bodies = ['{ "data": "tëst" }', "[NaN]", None, "", "<html>", '{"cut": ']
    published = build_poll_messages(polls(NOON, bodies=bodies), make_market_df())
    assert values(published, "payload") == sorted(body.encode() for body in bodies[:2])


def test_default_markets_are_open_at_expected_hours(spark):
    symbols = [symbol for *_, indices in MARKETS for symbol in indices]
    times = [NOON.replace(hour=hour, minute=30) for hour in (1, 3, 5, 7, 14)]
    filtered_df = gate_polls(
        polls(*times, symbols=symbols), create_default_markets_df(spark)
    )
    assert [
        (time.hour, name) for time, name in values(filtered_df, "polled_at", "market")
    ] == [
        (1, "Japan"),
        (3, "China"),
        (5, "India"),
        (14, "Germany"),
        (14, "USA"),
    ]
