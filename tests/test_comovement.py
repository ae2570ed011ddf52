"""Check correlations, connected components and factor loadings against reference results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, select
from tests.rows import make_df, values
from tickwarden.operators.comovement import correlations
from tickwarden.operators.factors import factor_loadings
from tickwarden.operators.graph import connected_components
from tickwarden.operators.prices import minute_returns
from tickwarden.plans.crosscheck import crosscheck_sql
from tickwarden.sources import schemas
from tickwarden.sources.tables import read_tables


@pytest.fixture
def returns_and_markets(spark, odd_dir):
    archive_df, markets_df = read_tables(spark, odd_dir, "tick_archive", "markets")
    return minute_returns(archive_df), markets_df


@pytest.mark.parametrize("tile_symbols", [1, 2])
def test_correlations_are_independent_of_tile_size(
    odd_dir, returns_and_markets, tile_symbols
):
    correlations_df = correlations(*returns_and_markets, tile_symbols=tile_symbols)
    assert_same_rows(
        correlations_df, run_sql(odd_dir, crosscheck_sql("return_correlations"))
    )


def test_correlation_is_null_for_series_constant_over_shared_minutes(spark):
    series = {
        "^FLAT": [0.001] * 10 + [0.004],
        "^UP": [minute / 1e4 for minute in range(10)],
        "^DOWN": [-minute / 3e4 for minute in range(10)],
        "^SHORT": [minute / 1e4 for minute in range(9)],
    }
    rows = [
        (symbol, 0, *point)
        for symbol, log_returns in series.items()
        for point in enumerate(log_returns)
    ]
    returns_df = make_df(
        "symbol string, epoch_day long, minute long, log_return double", rows
    )
    markets_df = make_df(schemas.MARKETS, [("Testland", "UTC", 0, 23, list(series))])
    assert values(
        correlations(returns_df, markets_df), "symbol_a", "symbol_b", "correlation"
    ) == [
        ("^DOWN", "^FLAT", None),
        ("^DOWN", "^UP", pytest.approx(-1)),
        ("^FLAT", "^UP", None),
    ]


def make_returns_and_market(series: dict, minutes_per_day: int = 1440):
    """Build returns and markets DataFrames for one market whose series all start in the same minute."""
    rows = [
        (symbol, minute // minutes_per_day, minute, float(log_return))
        for symbol, log_returns in series.items()
        for minute, log_return in enumerate(log_returns)
    ]
    returns_df = make_df(
        "symbol string, epoch_day long, minute long, log_return double", rows
    )
    return returns_df, make_df(
        schemas.MARKETS, [("Testland", "UTC", 0, 23, list(series))]
    )


@pytest.mark.parametrize("minutes_per_day", [1440, 1], ids=["one tile", "many tiles"])
def test_low_variance_returns_are_not_treated_as_constant(spark, minutes_per_day):
    price_offsets = np.arange(58) / 100
    low_variance_series = {
        f"^{start_price}": np.diff(np.log(start_price + price_offsets))
        for start_price in (40_000, 50_000)
    }
    returns_df, markets_df = make_returns_and_market(
        {**low_variance_series, "^FLAT": [0.0007] * 57}, minutes_per_day
    )
    expected = pytest.approx(
        np.corrcoef(*low_variance_series.values())[0, 1], rel=0, abs=1e-9
    )
    assert values(correlations(returns_df, markets_df), "correlation") == [
        None,
        None,
        expected,
    ]


def test_loadings_converge_with_many_symbols_and_no_dominant_factor(spark):
    matrix = np.random.default_rng(0).normal(0, 1e-3, (150, 200))
    loadings_df = factor_loadings(
        *make_returns_and_market(
            {f"^{n:03}": log_returns for n, log_returns in enumerate(matrix)}
        )
    )
    leading_vector = np.linalg.svd(matrix.T)[2][0]
    loadings = [loading for _, loading in values(loadings_df, "symbol", "loading")]
    assert loadings == pytest.approx(
        leading_vector * np.sign(leading_vector.sum()), abs=1e-6
    )


@pytest.mark.parametrize("probes", [1, 16])
def test_loadings_match_leading_singular_vector(odd_dir, returns_and_markets, probes):
    expected = []
    listed_returns = select(odd_dir, "FROM minute_returns JOIN listings USING (symbol)")
    for market, returns in listed_returns.query("log_return != 0").groupby("market"):
        matrix = returns.pivot(
            index="minute_start", columns="symbol", values="log_return"
        )
        _, singular_values, (leading_vector, *_) = np.linalg.svd(matrix.fillna(0))
        explained_share = singular_values[0] ** 2 / (singular_values**2).sum()
        loadings = zip(
            matrix.columns, leading_vector * np.sign(leading_vector.sum()), strict=True
        )
        expected += [
            (market, symbol, loading, explained_share) for symbol, loading in loadings
        ]

    schema_ddl = "market string, symbol string, loading double, explained_share double"
    loadings_df = factor_loadings(*returns_and_markets, probes)
    assert_same_rows(loadings_df, make_df(schema_ddl, expected), tolerance=1e-6)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1000, leaf) for leaf in range(1001, 1050)] + [
        (2000, 2001),
        (2001, 2000),
        (7, 7),
    ]
    labels_df = connected_components(make_df("one int, other int", edges))
    components_df = labels_df.groupBy("label").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [
        list(range(300)),
        list(range(1000, 1050)),
        [2000, 2001],
    ]
