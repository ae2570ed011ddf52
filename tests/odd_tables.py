"""Small raw tables covering every data quality issue that the jobs must handle.

All data is synthetic, including the deliberately corrupted documents.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.rows import (
    EPOCH,
    INFINITY,
    NAN,
    Tick,
    make_quote_response,
    write_landing_file,
    make_quote,
)
from tickwarden.plans.indicators import CPI_ID, GDP_ID
from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS

WEST = "America/New_York"
HALF = "Asia/Kolkata"
SOUTH = "Pacific/Auckland"

MARKETS = [
    ("Westland", WEST, 9, 20, ["^A", "^B", "^C", "^A", "^QUIET", None]),
    ("Halfland", HALF, 5, 6, ["^C", "^D", "^É"]),
    ("Southland", SOUTH, 12, 13, ["^E", "^B"]),
    ("Neverland", "UTC", 20, 3, ["^D"]),
    ("Emptyland", "UTC", 0, 23, []),
]
ZONES = {
    "^A": WEST,
    "^B": WEST,
    "^C": WEST,
    "^D": HALF,
    "^É": HALF,
    "^E": SOUTH,
    "^STRAY": "UTC",
}
COUNTRIES = [
    ("WE", "Westland"),
    ("W2", "Westland"),
    ("HA", "Halfland"),
    ("EM", "Emptyland"),
]
COUNTRIES += [("N1", None), ("N2", "Nowhere"), ("n3", "southland")]
INDICATORS = [GDP_ID, CPI_ID, "XX.GDP.OTHER", "NODOT"]

# Sessions start shortly before UTC midnight, on the days around a New York DST transition.
SESSION_STARTS = [
    datetime(2025, 3, day, 23, 48, tzinfo=timezone.utc) for day in (6, 7, 8, 9, 10, 12)
]
HOT_KEY_TIMESTAMP = SESSION_STARTS[1] + timedelta(minutes=5, seconds=7)
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
DST_OVERLAP_TIME = datetime(2024, 11, 3, 1, 30, tzinfo=timezone.utc)

TICK_FAULTS = [
    *({"symbol": symbol} for symbol in (None, "", "^a", " ^A")),
    *({"price": price} for price in (None, NAN, INFINITY, -INFINITY, 0.0, -5.0)),
    *(
        {"zone_name": zone}
        for zone in (None, "", "Mars/Base", "utc", "+01:00", "PST", HALF)
    ),
    *({"percent_change": change} for change in (None, NAN, INFINITY, 0.0)),
    *({"quote_time": time} for time in (None, EPOCH, DST_GAP_TIME, DST_OVERLAP_TIME)),
]
QUOTE_FAULTS = [
    *({"regularMarketPrice": price} for price in ("12.5", {"raw": 1}, True)),
    *(
        {"regularMarketTime": time}
        for time in (1741305600000, 1741305600.5, "1741305600", -1)
    ),
    *({"regularMarketVolume": volume} for volume in (None, -1, 2.5)),
    *({"regularMarketPreviousClose": close} for close in (0, NAN, 55.5)),
    {"note": 'a "quoted" {text}', "tags": [1, {"deep": None}], "open": False},
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"quoteResponse": {"result": [{"sym',
    "{} {}",
]
MALFORMED_BODIES += [
    "null",
    "[]",
    '{"message": "slow down"}',
    '{"quoteResponse": {"result": null}}',
]
MALFORMED_BODIES += [
    make_quote_response(error="none found"),
    '[{"message": 1}]',
    "[{}, null]",
    "[{}, []]",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all raw tables under ``output_dir``."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    tables = {
        "markets": MARKETS,
        "quote_polls": _generate_polls(rng, ticks),
        "quote_messages": _generate_messages(rng, ticks),
        "tick_archive": ticks,
        "stored_ticks": _generate_stored_ticks(rng, ticks),
        "tick_labels": [
            (tick.tick_id, rng.choice([True, False, None])) for tick in ticks[::3]
        ],
        "countries": COUNTRIES,
        "indicator_catalog": [
            (indicator_id, None) for indicator_id in [*INDICATORS, "NE.VER.FETCHED"]
        ],
        "indicator_responses": _generate_indicator_responses(rng),
    }
    for name, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            write_landing_file(
                output_dir / f"{name}.parquet", RAW_TABLE_SCHEMAS[name], file_rows
            )


def _generate_ticks(rng: random.Random) -> list[Tick]:
    ticks = [
        tick
        for session_start in SESSION_STARTS
        for tick in _generate_session_ticks(rng, session_start)
    ]
    ticks += [
        tick._replace(**fault) for fault in TICK_FAULTS for tick in rng.sample(ticks, 4)
    ]
    ticks += rng.sample(ticks, 100)
    hot_key_prices = [round(rng.gauss(100, 0.3), 3) for _ in range(len(ticks) // 2)]
    ticks += [
        Tick(0, "^A", HOT_KEY_TIMESTAMP, price, WEST, 0.1, HOT_KEY_TIMESTAMP)
        for price in hot_key_prices
    ]
    rng.shuffle(ticks)
    return [
        tick._replace(tick_id=tick_id) for tick_id, tick in enumerate(ticks, start=-500)
    ]


def _generate_session_ticks(rng: random.Random, session_start: datetime) -> list[Tick]:
    """Generate ticks from a shared random walk, with a run of stale ``^C`` prices and a gap in ``^B``."""
    ticks, base_price = [], 100.0
    for minute in range(24):
        base_price *= 1 + rng.gauss(0, 0.001)
        for symbol, zone in ZONES.items():
            for _ in range(
                0 if symbol == "^B" and 3 <= minute < 8 else rng.randint(2, 4)
            ):
                noise = rng.gauss(0, 0.002 if zone == HALF else 0.0002)
                outlier_factor = rng.choices([1, 1.04, 0.96, 10], [200, 2, 2, 0.3])[0]
                market_spike_factor = (
                    1.1 if minute == 15 and ticks[-1].symbol != symbol else 1
                )
                is_stale = symbol == "^C" and minute < 5
                price = (
                    100.0
                    if is_stale
                    else round(
                        base_price * (1 + noise) * outlier_factor * market_spike_factor,
                        4,
                    )
                )
                quote_time = session_start + timedelta(
                    minutes=minute, seconds=rng.randrange(60)
                )
                delay = rng.choices(
                    [rng.uniform(0, 3), 60, 200, 90_000, -5], [90, 2, 3, 2, 1]
                )[0]
                received_at = quote_time + timedelta(seconds=delay)
                ticks.append(
                    Tick(
                        0,
                        symbol,
                        quote_time,
                        price,
                        zone,
                        round(price - 100, 3),
                        received_at,
                    )
                )
    return ticks


def _generate_quote_body(rng: random.Random, tick: Tick) -> str | None:
    extra_fields = {
        "regularMarketPreviousClose": 100,
        "regularMarketVolume": rng.randrange(10_000),
    }
    base_quote = make_quote(tick, **extra_fields)
    bodies = [
        make_quote_response(base_quote),
        make_quote_response(base_quote | rng.choice(QUOTE_FAULTS)),
        make_quote_response(
            None, base_quote, 7, base_quote, [base_quote], error={"code": 1}
        ),
        rng.choice(MALFORMED_BODIES),
    ]
    return rng.choices(bodies, [90, 5, 2, 3])[0]


def _generate_messages(rng: random.Random, ticks: list[Tick]) -> list[tuple]:
    messages = []
    offsets = {0: 65_000, 1: -20, 7: 2**40}
    for tick in sorted(ticks, key=lambda tick: tick.received_at):
        partition = rng.choice(list(offsets))
        body = _generate_quote_body(rng, tick)
        offsets[partition] += rng.choices([1, 2, 200_000], [200, 2, 1])[0]
        encoding = rng.choices(["utf-8", "latin-1", "utf-16"], [95, 4, 1])[0]
        payload = None if body is None else body.encode(encoding)
        messages.append((partition, offsets[partition], tick.received_at, payload))
    return messages


def _generate_polls(rng: random.Random, ticks: list[Tick]) -> list[tuple]:
    market_close = SESSION_STARTS[0] + timedelta(minutes=12)
    boundary_ticks = [
        ticks[0]._replace(
            symbol="^E", received_at=market_close + timedelta(microseconds=offset)
        )
        for offset in (-1, 0, 1)
    ]
    polls = []
    for poll_id, tick in enumerate(ticks + boundary_ticks):
        status = rng.choices([200, 429, 500, None], [75, 10, 10, 5])[0]
        body = _generate_quote_body(rng, tick) if status else None
        polls.append((poll_id, tick.symbol or "^A", tick.received_at, status, body))
    return polls + rng.sample(polls, 200)


def _generate_stored_ticks(rng: random.Random, ticks: list[Tick]) -> list[tuple]:
    keyed_ticks = [
        tick for tick in ticks[::4] if tick.symbol is not None and tick.quote_time
    ]
    stored_by_key = {("^ONLY", SESSION_STARTS[-1]): (NAN, None, None)}
    for tick in keyed_ticks:
        price = rng.choice([tick.price, tick.price, 1.0, None])
        stored_by_key[tick.symbol, tick.quote_time] = (
            price,
            tick.zone_name,
            tick.percent_change,
        )
    return [(*key, *fields) for key, fields in stored_by_key.items()]


def _generate_indicator_responses(rng: random.Random) -> list[tuple]:
    country_codes = [code for code, _ in COUNTRIES] + ["UNLISTED"]
    series_keys = [
        (code, indicator_id)
        for code in country_codes
        for indicator_id in [*INDICATORS, "UN.LISTED"]
    ]
    requests = [key for key in series_keys for _ in range(rng.randrange(4))] + [
        ("WE", GDP_ID)
    ] * 40
    responses = []
    for response_id, key in enumerate(requests):
        status = rng.choices([200, 500, None], [85, 10, 5])[0]
        body = rng.choices(
            [_generate_indicator_body(rng), rng.choice(MALFORMED_BODIES)], [85, 15]
        )[0]
        responses.append(
            (
                response_id,
                *key,
                rng.choice(SESSION_STARTS),
                status,
                body if status else None,
            )
        )
    return responses + rng.sample(responses, 15)


def _generate_indicator_body(rng: random.Random) -> str:
    dates = [str(year) for year in range(2002, 2026) if rng.random() < 0.9]
    dates += ["2010", "2011Q1", " 2012", None]
    edge_case_values = [None, NAN, INFINITY, 0, -100, -3.5, "4.5"]
    entries = [
        {
            "country": {"id": "ZZ"},
            "date": date,
            "value": rng.choice([1, 2.5, 7] * 9 + edge_case_values),
        }
        for date in dates
    ]
    return json.dumps([{"page": 1}, entries + rng.choice([[], [], [None, 3]])])
