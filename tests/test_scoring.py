"""Tests for batch z-score anomaly detection and its variants."""

import random
import statistics

import pytest

from tests.rows import (
    NAN,
    make_archive_df,
    timestamp_at,
    make_constant_price_ticks,
    make_tick,
    values,
)
from tickwarden.functions.clock import SECONDS_PER_DAY
from tickwarden.operators.detectors import ewma_chart, trailing_scores
from tickwarden.operators.scoring import (
    flagged_ticks,
    score_in_every_window,
    score_keys,
    score_ticks,
)
from tickwarden.operators.ticks import as_quote_ticks, clean_ticks
from tickwarden.settings import DetectorSettings, YearRange


def clean_and_score_ticks(ticks, **settings):
    return score_ticks(
        clean_ticks(make_archive_df(ticks)), "quote_time", DetectorSettings(**settings)
    )


def score_tick_keys(ticks):
    return score_keys(as_quote_ticks(make_archive_df(ticks)))


def z_score(price, sample):
    if price is None or len(set(sample)) < 2:
        return None
    return (price - statistics.fmean(sample)) / statistics.stdev(sample)


def random_ticks(count, seconds):
    rng = random.Random(3)
    prices = [
        rng.choices([rng.gauss(100, 1), 130.0, None], [90, 5, 5])[0]
        for _ in range(count)
    ]
    return [make_tick(rng.randrange(seconds), price) for price in prices]


@pytest.mark.parametrize(
    "calm, score, flagged", [(10, 3.015113, True), (9, 2.846050, False)]
)
def test_sample_includes_scored_tick_so_flagging_needs_eleven_ticks(
    spark, calm, score, flagged
):
    spike = (
        clean_and_score_ticks(
            [*make_constant_price_ticks(0, calm), make_tick(30, 200.0)]
        )
        .where("price = 200")
        .first()
    )
    assert (spike.z_score, spike.is_anomaly) == (pytest.approx(score), flagged)


def test_threshold_is_inclusive_and_two_sided(spark):
    scored = clean_and_score_ticks(
        [make_tick(0, 1.0), make_tick(1, 2.0), make_tick(2, 3.0)], threshold=1.0
    )
    assert values(scored, "z_score", "is_anomaly") == [
        (-1.0, True),
        (0.0, False),
        (1.0, True),
    ]


@pytest.mark.parametrize("count", [1, 30])
def test_constant_prices_are_not_flagged(spark, count):
    scored = clean_and_score_ticks([make_tick(7 * step, 0.1) for step in range(count)])
    assert values(scored, "z_score", "is_anomaly") == [(None, False)] * count


def test_nan_price_does_not_affect_other_anomaly_flags(spark):
    ticks = [*make_constant_price_ticks(0), make_tick(20, NAN), make_tick(30, 200.0)]
    actual = values(clean_and_score_ticks(ticks), "price", "is_anomaly")
    assert actual == [(None, False), *[(100.0, False)] * 10, (200.0, True)]


def test_latest_window_determines_anomaly_flag(spark):
    ticks = [*make_constant_price_ticks(0), make_tick(60, 200.0)]
    spike = score_in_every_window(make_archive_df(ticks), "quote_time").where(
        "price = 200"
    )
    assert [flag for _, flag in values(spike, "window_start", "is_anomaly")] == [
        True
    ] * 4 + [False]
    assert score_tick_keys(ticks).where("is_anomaly").isEmpty()


def test_duplicates_count_in_statistics_but_are_output_once(spark):
    scored = score_tick_keys(
        [*[make_tick(0, 100.0) for _ in range(10)], make_tick(30, 200.0)]
    )
    assert values(scored, "price", "is_anomaly") == [(100.0, False), (200.0, True)]


def test_deduplication_keeps_max_shifted_time_then_price_then_percent_change(spark):
    by_time = [make_tick(0, 9.0), make_tick(0, 1.0, zone_name="America/New_York")]
    by_price = [
        make_tick(1, None),
        make_tick(1, -2.0),
        make_tick(1, -3.0, percent_change=9.0),
    ]
    by_change = [
        make_tick(2, 3.0, percent_change=change) for change in (None, -1.0, NAN)
    ]
    deduplicated_df = score_tick_keys(by_time + by_price + by_change)
    assert values(deduplicated_df, "timestamp", "price", "percent_change") == [
        (timestamp_at(0), 1.0, 0.5),
        (timestamp_at(1), -2.0, 0.5),
        (timestamp_at(2), 3.0, -1.0),
    ]


@pytest.mark.parametrize("window, slide", [(300, 60), (60, 60), (140, 7), (200, 1)])
def test_scores_match_python_reference_for_any_window(spark, window, slide):
    ticks = random_ticks(900, 9000)
    settings = DetectorSettings(window, slide, threshold=2.0)

    def compute_expected_score(target):
        start = target.quote_time.timestamp() // slide * slide
        window_ticks = [
            tick for tick in ticks if 0 <= tick.quote_time.timestamp() - start < window
        ]
        return z_score(
            target.price,
            [tick.price for tick in window_ticks if tick.price is not None],
        )

    expected = {tick.tick_id: compute_expected_score(tick) for tick in ticks}
    scores = score_ticks(make_archive_df(ticks), "quote_time", settings)
    assert dict(values(scores, "tick_id", "z_score")) == pytest.approx(expected)
    flagged_ids = values(
        flagged_ticks(make_archive_df(ticks), "quote_time", settings), "tick_id"
    )
    assert flagged_ids == [
        tick_id for tick_id, score in expected.items() if abs(score or 0) >= 2
    ]


@pytest.mark.parametrize("seconds", [1, 45, 300])
def test_trailing_scores_match_python_reference(spark, seconds):
    ticks = [tick for tick in random_ticks(500, 1500) if tick.price is not None]

    def compute_expected_score(target):
        ages = [
            ((target.quote_time - tick.quote_time).total_seconds(), tick)
            for tick in ticks
        ]
        return z_score(
            target.price, [tick.price for age, tick in ages if 1 <= age <= seconds]
        )

    scores = dict(
        values(trailing_scores(make_archive_df(ticks), seconds), "tick_id", "z_score")
    )
    assert scores == pytest.approx(
        {tick.tick_id: compute_expected_score(tick) for tick in ticks}
    )


@pytest.mark.parametrize("smoothing", [0.01, 0.1, 0.9])
def test_ewma_chart_matches_recurrence_over_full_days(spark, smoothing):
    rng = random.Random(5)
    close_times = [
        *range(0, 2 * SECONDS_PER_DAY, 60),
        5 * SECONDS_PER_DAY,
        9 * SECONDS_PER_DAY,
        9 * SECONDS_PER_DAY + 600,
    ]
    closes = [
        make_tick(second, rng.choice([rng.gauss(50, 1)] * 99 + [500]))
        for second in close_times
    ]
    chart = values(ewma_chart(make_archive_df(closes), smoothing).drop("symbol"))

    mean, variance = closes[0].price, 0.0
    for close, (_, *actual_stats, flag) in zip(closes, chart, strict=True):
        residual = close.price - mean
        assert flag == (variance > 0 and abs(residual) >= 3 * variance**0.5)
        mean += smoothing * residual
        variance = (1 - smoothing) * (variance + smoothing * residual**2)
        assert actual_stats == pytest.approx([mean, variance**0.5], rel=1e-9)


@pytest.mark.parametrize(
    "wrong",
    [
        {"slide_seconds": 0},
        {"slide_seconds": 70},
        {"slide_seconds": 600},
        {"threshold": NAN},
        {"lateness_seconds": -1},
        {"clock": "received_at"},
    ],
)
def test_rejects_invalid_detector_settings(wrong):
    with pytest.raises(ValueError):
        DetectorSettings(**wrong)


def test_rejects_reversed_year_range():
    with pytest.raises(ValueError):
        YearRange(2024, 2004)
