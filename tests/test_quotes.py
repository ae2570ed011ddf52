"""Tests for converting between quote messages and ticks. The corrupted messages are synthetic."""

import json

from tests.comparing import assert_same_rows, query_with_views
from tests.rows import (
    EPOCH,
    INFINITY,
    NAN,
    NOON,
    timestamp_at,
    make_quote_response,
    make_df,
    make_message,
    make_quote,
    make_tick,
    values,
)
from tickwarden.functions.clock import LAST_EPOCH_SECOND
from tickwarden.operators.quotes import TICK_COLUMNS, parse_ticks, rejected_quotes
from tickwarden.plans.quotes import tick_replay_publish
from tickwarden.sources import schemas
from tickwarden.sources.tables import read_table

VALID_TICK = make_tick(0, 4000.0, zone_name="America/New_York")


def make_messages_df(*payloads):
    return make_df(
        schemas.QUOTE_MESSAGES, [make_message(payload) for payload in payloads]
    )


def test_parses_quote_into_tick_with_both_timestamps(spark):
    ticks = parse_ticks(
        make_messages_df(
            make_quote_response(make_quote(VALID_TICK, currency="XXX"), error="ignored")
        )
    )
    assert values(ticks, *TICK_COLUMNS) == [
        ("^A", 4000.0, NOON, timestamp_at(5 * 3600), 0.5)
    ]


def test_positions_count_invalid_elements_and_duplicates_are_kept(spark):
    padded_quote = make_quote(VALID_TICK, symbol=" ^a")
    ticks = parse_ticks(
        make_messages_df(make_quote_response(None, padded_quote, "text", padded_quote))
    )
    assert values(ticks, "position", "symbol") == [(2, " ^a"), (4, " ^a")]


def test_invalid_price_becomes_null_without_dropping_tick(spark):
    prices = [NAN, INFINITY, "12.5", "NaN", {"raw": 1}, [1], True, None, 0, -2]
    body = make_quote_response(
        *[make_quote(VALID_TICK, regularMarketPrice=price) for price in prices]
    )
    assert values(parse_ticks(make_messages_df(body)), "price") == [None] * 8 + [
        -2.0,
        0.0,
    ]


def test_accepts_only_timestamps_from_1970_through_2099(spark):
    times = [
        -1,
        0,
        LAST_EPOCH_SECOND,
        LAST_EPOCH_SECOND + 1,
        10**18,
        10**30,
        1.5,
        "5",
        None,
    ]
    body = make_quote_response(
        *[make_quote(VALID_TICK, regularMarketTime=time) for time in times]
    )
    first, last = values(parse_ticks(make_messages_df(body)), "timestamp")
    assert (first, last.isoformat()) == (EPOCH, "2099-12-31T23:59:59+00:00")


def test_rejected_records_report_first_matching_reason(spark):
    mixed_body = make_quote_response(
        make_quote(VALID_TICK),
        make_quote(VALID_TICK, symbol=None, regularMarketTime=None),
        make_quote(VALID_TICK, regularMarketTime="soon", exchangeTimezoneName=None),
        make_quote(VALID_TICK, exchangeTimezoneName="america/new_york"),
    )
    payloads = [
        None,
        b"",
        b"\xff\xfe",
        mixed_body[:-1],
        '{"data": "test"}',
        make_quote_response(),
        mixed_body,
    ]
    rejects = values(
        rejected_quotes(make_messages_df(*payloads)), "offset_no", "position", "reason"
    )
    assert [reject[1:] for reject in rejects] == [
        *[(0, "no_payload")] * 2,
        *[(0, "not_json")] * 2,
        *[(0, "no_quotes")] * 2,
        (2, "no_symbol"),
        (3, "bad_time"),
        (4, "bad_zone"),
    ]


def test_rejected_record_preserves_raw_payload(spark):
    rejects = rejected_quotes(make_messages_df(b"\xff\x00{"))
    assert values(rejects, "payload", "payload_bytes") == [(b"\xff\x00{", 3)]


def test_every_message_is_parsed_or_rejected(spark, odd_dir):
    messages_df = read_table(spark, odd_dir, "quote_messages")
    key_cols = ("partition_id", "offset_no")
    parsed = set(values(parse_ticks(messages_df), *key_cols, "position"))
    rejected = set(values(rejected_quotes(messages_df), *key_cols, "position"))
    assert not parsed & rejected
    assert {key[:2] for key in parsed | rejected} == set(values(messages_df, *key_cols))


def test_replayed_ticks_survive_the_round_trip(spark, odd_dir):
    published = tick_replay_publish(spark, odd_dir)
    archive = query_with_views(
        odd_dir,
        """SELECT symbol, if(isfinite(price), price, NULL) AS price, quote_time, zone_name,
                  if(isfinite(percent_change), percent_change, NULL) AS percent_change
           FROM archive""",
    )
    assert_same_rows(published.drop("value"), archive, tolerance=0)
    for payload, symbol, price, time in values(
        published, "value", "symbol", "price", "quote_time"
    ):
        (quote,) = json.loads(payload)["quoteResponse"]["result"]
        assert (quote.get("symbol"), quote.get("regularMarketPrice")) == (symbol, price)
        assert quote.get("regularMarketTime") == (time and time.timestamp())
