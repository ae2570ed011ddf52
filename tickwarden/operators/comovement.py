"""Pairwise return correlations and correlated symbol groups within each market.

A self-join on returns would produce one row per pair per minute. Instead, each market's
minute-by-symbol matrix is partitioned into tiles of bounded size. Pairwise central moments are
computed per tile by matrix multiplication, then merged across tiles.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.graph import connected_components
from tickwarden.storage import materialize

TILE_SYMBOLS = 1024
TILE_DAYS = 7

_PAIR_KEY = ("market", "symbol_a", "symbol_b")
_MOMENTS = ("minutes", "mean_a", "mean_b", "moment_aa", "moment_bb", "moment_ab")

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_CELLS_PER_PASS = 1 << 20


def tile_moments(
    returns: DataFrame, markets: DataFrame, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute per-tile means and centred sums for each pair with ``symbol_a < symbol_b``.

    Only minutes shared by both symbols are used. For a series that is constant over those minutes,
    the mean is exactly that constant and the centred sums are exactly zero.
    """
    returns_by_day = returns.groupBy("symbol", "epoch_day").agg(
        F.collect_list(F.struct("minute", "log_return")).alias("points")
    )
    band = F.floor(F.col("place") / tile_symbols)
    last_band = F.floor((F.col("width") - 1) / tile_symbols)
    tiled_returns = (
        returns_by_day.join(_index_market_symbols(markets), "symbol")
        .withColumn("other_band", F.explode(F.sequence(F.lit(0), last_band)))
        .select(
            "market",
            F.floor(F.col("epoch_day") / TILE_DAYS).alias("period"),
            F.least(band, "other_band").alias("band_a"),
            F.greatest(band, "other_band").alias("band_b"),
            band.alias("band"),
            "symbol",
            "points.minute",
            "points.log_return",
        )
    )
    fields = [f"{name} string" for name in _PAIR_KEY] + [
        f"{name} double" for name in _MOMENTS
    ]
    tiles = tiled_returns.groupBy("market", "period", "band_a", "band_b")
    return tiles.applyInPandas(_compute_tile_moments, ", ".join(fields))


def correlations(
    returns: DataFrame,
    markets: DataFrame,
    min_minutes: int = 10,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Compute the Pearson correlation of returns for each pair of symbols in a market.

    Only shared minutes are used. The correlation is null if either series is constant over them.
    """

    def merge_comoment(left: str, right: str) -> Column:
        """Sum the within-tile co-moments and add the between-tile term, as in ``merge_moments``."""
        total = F.col("minutes") * F.col(f"mean_{left}")
        mean = F.col(f"mean_{right}")
        grand_mean = F.sum(total) / F.sum("minutes")
        between_tiles = F.count("*") * (
            F.covar_pop(total, mean) - grand_mean * F.covar_pop("minutes", mean)
        )
        return F.sum(f"moment_{left}{right}") + between_tiles

    def centred_norm(side: str) -> Column:
        mean_col = f"mean_{side}"
        has_variance = (F.max(f"moment_{side}{side}") > 0) | (
            F.min(mean_col) < F.max(mean_col)
        )
        return F.when(has_variance, F.sqrt(F.abs(merge_comoment(side, side))))

    ratio = F.try_divide(
        merge_comoment("a", "b"), centred_norm("a") * centred_norm("b")
    )
    correlation = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    return (
        tile_moments(returns, markets, tile_symbols)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("minutes").cast("long").alias("shared_minutes"),
            correlation.alias("correlation"),
        )
        .where(F.col("shared_minutes") >= min_minutes)
    )


def group_correlated_symbols(
    returns: DataFrame,
    markets: DataFrame,
    min_correlation: float = 0.5,
    min_minutes: int = 10,
) -> DataFrame:
    """Assign each symbol in ``returns`` to its connected component in the correlation graph."""
    returns = materialize(returns, "returns")
    edges = correlations(returns, markets, min_minutes)
    edges = edges.where(F.col("correlation") >= min_correlation).select(
        "symbol_a", "symbol_b"
    )
    labelled = (
        returns.select("symbol")
        .distinct()
        .join(connected_components(edges).toDF("symbol", "label"), "symbol", "left")
        .withColumn("label", F.coalesce("label", "symbol"))
    )
    groups = labelled.groupBy("label").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return labelled.join(groups, "label").drop("label")


def _index_market_symbols(markets: DataFrame) -> DataFrame:
    """Return each market's distinct symbols with sorted index (``place``) and count (``width``)."""
    symbols = F.sort_array(F.array_distinct(F.array_compact("indices")))
    listings = markets.select(
        "market", symbols.alias("symbols"), F.size(symbols).alias("width")
    )
    return listings.select(
        "market", "width", F.posexplode("symbols").alias("place", "symbol")
    )


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    symbol_codes, symbols = pd.factorize(tile["symbol"], sort=True)
    minute_codes, minutes = pd.factorize(np.concatenate(tile["minute"].to_numpy()))
    coords = minute_codes, np.repeat(symbol_codes, tile["minute"].map(len))
    values, present = np.zeros((2, len(minutes), len(symbols)))
    values[coords], present[coords] = np.concatenate(tile["log_return"].to_numpy()), 1.0

    a, b = (
        np.unique(symbol_codes[tile["band"] == tile[side]])
        for side in ("band_a", "band_b")
    )
    minutes = present[:, a].T @ present[:, b]
    i, j = np.nonzero((minutes > 0) & (a[:, None] < b))
    minutes = minutes[i, j]
    firsts = a[i]
    seconds = b[j]

    def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left[:, a].T @ right[:, b])[i, j]

    means = (
        np.stack((pairwise_dot(values, present), pairwise_dot(present, values)))
        / minutes
    )
    sum_squares = np.stack(
        (pairwise_dot(values**2, present), pairwise_dot(present, values**2))
    )
    comoments = pairwise_dot(values, values) - minutes * means.prod(axis=0)
    moments = np.vstack((minutes, means, sum_squares - minutes * means**2, comoments))

    unstable = np.flatnonzero(
        (minutes > 1)
        & (moments[3:5] < _CANCELLATION_THRESHOLD * sum_squares).any(axis=0)
    )
    for batch in np.array_split(
        unstable, 1 + len(unstable) * len(values) // _CELLS_PER_PASS
    ):
        moments[1:, batch] = _two_pass_moments(
            values, present, firsts[batch], seconds[batch]
        )
    pair_keys = dict(
        zip(_PAIR_KEY, (tile["market"].iat[0], symbols[firsts], symbols[seconds]))
    )
    return pd.DataFrame(pair_keys | dict(zip(_MOMENTS, moments, strict=True)))


def _two_pass_moments(
    values: np.ndarray, present: np.ndarray, firsts: np.ndarray, seconds: np.ndarray
) -> list[np.ndarray]:
    """Compute two-pass moments for the column pairs indexed by ``firsts`` and ``seconds``.

    Each series is shifted by its first shared value for numerical stability.
    """
    shared_mask = present[:, firsts] * present[:, seconds]

    def centre_series(symbol_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        origin = values[shared_mask.argmax(axis=0), symbol_codes]
        shifted = (values[:, symbol_codes] - origin) * shared_mask
        shifted_mean = shifted.sum(axis=0) / shared_mask.sum(axis=0)
        return origin + shifted_mean, shifted - shifted_mean * shared_mask

    (mean_a, a), (mean_b, b) = centre_series(firsts), centre_series(seconds)
    return [mean_a, mean_b, *((x * y).sum(axis=0) for x, y in ((a, a), (b, b), (a, b)))]
