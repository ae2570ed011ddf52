"""Check price panels, change points and approximate aggregates against reference computations."""

import itertools
import math
import random

import numpy as np
import pytest

from tests.comparing import to_arrow_table, physical_plan, select
from tests.odd_tables import SESSION_STARTS
from tests.rows import make_archive_df, make_tick, values
from tickwarden.operators.change_points import find_optimal_boundaries
from tickwarden.operators.panels import price_series
from tickwarden.operators.tick_health import find_decimal_shifts
from tickwarden.plans.detectors import price_change_points
from tickwarden.plans.health import (
    distinct_quote_counts,
    feed_latency_percentiles,
    topic_offset_gaps,
)
from tickwarden.plans.prices import return_tail_quantiles
from tickwarden.sources.tables import read_tables

PENALTY = 1e-5


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def segment_cost(levels) -> float:
    return PENALTY + len(levels) * np.var(levels)


def segmentation_cost(levels, bounds) -> float:
    return sum(
        segment_cost(levels[start:end]) for start, end in itertools.pairwise(bounds)
    )


def assert_near_rank(estimate, sample, quantile, error):
    """Assert that ``estimate`` is in the sorted ``sample`` at a relative rank near ``quantile``."""
    min_rank = sample.searchsorted(estimate) + 1
    max_rank = sample.searchsorted(estimate, "right")
    tolerance = error * len(sample) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sample) <= max_rank + tolerance


def test_price_series_applies_and_pushes_down_filters(spark, configure, odd_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    stored_ticks, markets = read_tables(spark, odd_dir, "stored_ticks", "markets")
    times = values(stored_ticks.where("symbol = '^C'"), "quote_time")
    selected = [time for time in times if time >= SESSION_STARTS[1]][:10]
    series = price_series(
        stored_ticks, markets, selected[0], selected[-1], ["Halfland"], ["^C", "^A"]
    )

    assert values(series, "market", "symbol", "quote_time") == [
        ("Halfland", "^C", time) for time in selected
    ]
    for predicate in (
        "GreaterThanOrEqual(quote_time",
        "LessThanOrEqual(quote_time",
        "In(symbol",
    ):
        assert predicate in physical_plan(series)


def test_offset_gap_check_prunes_payload_column(spark, odd_dir):
    assert "payload" not in physical_plan(topic_offset_gaps(spark, odd_dir))


def test_only_powers_of_ten_count_as_decimal_shifts(spark):
    prices = [100.0] * 6 + [1010.0, 0.99, 500.0, 104.0, -1000.0]
    shifts = find_decimal_shifts(
        make_archive_df(
            [make_tick(second, price) for second, price in enumerate(prices)]
        )
    )
    repairs = dict(values(shifts, "slipped_places", "repaired_price"))
    assert repairs == pytest.approx({-2: 99, 1: 101})


@pytest.mark.parametrize("length", range(1, 10))
def test_optimal_boundaries_match_brute_force_minimum_cost(length):
    rng = random.Random(length)
    levels = np.array(
        [8 + rng.choice([0, 0.01]) + rng.gauss(0, 0.002) for _ in range(length)]
    )
    segmentations = [
        (0, *change_points, length)
        for count in range(length)
        for change_points in itertools.combinations(range(1, length), count)
    ]
    min_cost = min(segmentation_cost(levels, bounds) for bounds in segmentations)
    assert segmentation_cost(
        levels, find_optimal_boundaries(levels, PENALTY)
    ) == pytest.approx(min_cost, abs=1e-12)


def test_segments_cover_each_day_at_minimum_cost(spark, odd_dir):
    days = select(
        odd_dir,
        """SELECT symbol, list(minute_start ORDER BY minute_start) AS starts,
                  list(level ORDER BY minute_start) AS levels
           FROM (SELECT symbol, minute_start, ln(median(price)) AS level
                 FROM ticks WHERE price > 0 GROUP BY ALL)
           GROUP BY symbol, minute_start::DATE""",
    )
    result = to_arrow_table(price_change_points(spark, odd_dir)).to_pandas()
    segments = result.set_index(["symbol", "first_minute"]).sort_index()
    assert segments["minutes"].sum() == days["levels"].map(len).sum()

    for symbol, starts, levels in days.itertuples(index=False):
        bounds = [0]
        while (start := bounds[-1]) < len(levels):
            segment = segments.loc[symbol, starts[start]]
            bounds.append(end := start + segment["minutes"])
            assert segment["last_minute"] == starts[end - 1]
            assert math.log(segment["level_price"]) == pytest.approx(
                levels[start:end].mean()
            )
        min_costs = [0.0]
        for end in range(1, len(levels) + 1):
            min_costs.append(
                min(
                    min_costs[split] + segment_cost(levels[split:end])
                    for split in range(end)
                )
            )
        assert segmentation_cost(levels, bounds) == pytest.approx(
            min_costs[-1], abs=1e-12
        )


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT market, received_at::DATE AS received_day,
                  list_sort(list((epoch_us(received_at) - epoch_us(quote_time)) / 1e6)) AS delays
           FROM ticks JOIN listings USING (symbol) GROUP BY ALL""",
    )
    estimates = to_arrow_table(feed_latency_percentiles(spark, data_dir)).to_pandas()
    for row in estimates.merge(exact, how="outer").itertuples():
        assert (row.ticks, row.over_minute) == (
            len(row.delays),
            (row.delays > 60).sum(),
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_rank(estimate, row.delays, quantile, error=0.002)


def test_tail_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT symbol, list_sort(list(move)) AS sample
           FROM (SELECT symbol, price / lag(price) OVER in_order - 1 AS move
                 FROM ticks WHERE price > 0
                 WINDOW in_order AS (PARTITION BY symbol ORDER BY quote_time, tick_id)
                 QUALIFY quote_time <= lag(quote_time) OVER in_order + INTERVAL 300 SECOND)
           GROUP BY symbol""",
    )
    estimates = to_arrow_table(return_tail_quantiles(spark, data_dir)).to_pandas()
    for row in estimates.merge(exact, how="outer").itertuples():
        assert row.moves == len(row.sample)
        for column in ("q01", "q05", "q95", "q99"):
            assert_near_rank(
                getattr(row, column), row.sample, int(column[1:]) / 100, error=0.001
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT period, period_start, count(*) AS ticks, count(DISTINCT symbol) AS true_symbols,
                  count(DISTINCT (symbol, quote_time)) AS true_keys
           FROM (SELECT *, unnest(['day', 'week', 'all']) AS period,
                        unnest([received_at, date_trunc('week', received_at),
                                min(received_at) OVER ()])::DATE AS period_start
                 FROM ticks)
           GROUP BY ALL""",
    )
    estimates = to_arrow_table(distinct_quote_counts(spark, data_dir)).to_pandas()
    for row in estimates.merge(exact, how="outer").itertuples():
        expected = pytest.approx((row.true_symbols, row.true_keys), rel=0.05, abs=2)
        assert (row.symbols, row.tick_keys) == expected
