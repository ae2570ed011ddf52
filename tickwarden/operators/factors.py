"""Each market's dominant factor: the leading singular vector of its return matrix.

The minute-by-symbol matrix is kept as a sparse table, and symbol pairs are never materialized. A
single restarted block Lanczos loop processes all markets together. Each iteration uses two joins to
multiply a few *probe* vectors by the matrix and its transpose, then refines each market's small
basis within a single task. A market is excluded from the loop once its leading vector converges.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.markets import join_markets
from tickwarden.storage import materialize

PROBES = 16

_MAX_BASIS_BLOCKS = 6
_TOLERANCE = 1e-9
_RANK_TOLERANCE = 1e-8
_MEMBER_KEY = ["market", "symbol"]
_STATE_SCHEMA = (
    "market string, symbol string, squares double, loading double, explained_share double, "
    "basis array<double>, basis_image array<double>, probe array<double>"
)


def factor_loadings(
    returns: DataFrame, markets: DataFrame, num_probes: int = PROBES
) -> DataFrame:
    """Compute symbol loadings on the leading right singular vector of each market's returns.

    Symbols with no non-zero returns are omitted. Missing returns are treated as zero, and the data
    is not centred or scaled. The vector has unit norm and a non-negative sum; ``explained_share``
    is the fraction of the market's sum of squares that it explains.
    """
    nonzero_returns = join_markets(returns.where(F.col("log_return") != 0), markets)
    matrix = materialize(
        nonzero_returns.select(*_MEMBER_KEY, "minute", "log_return"), "market-returns"
    )
    empty_array = F.array().cast("array<double>")
    initial_probe = F.array(
        *(F.xxhash64("symbol", F.lit(i)) / 2.0**63 for i in range(num_probes))
    )
    state = matrix.groupBy(*_MEMBER_KEY).agg(
        F.sum(F.col("log_return") ** 2).alias("squares")
    )
    state = state.withColumns(
        {"basis": empty_array, "basis_image": empty_array, "probe": initial_probe}
    )

    def weighted_sums(vector_col: str) -> Column:
        return F.array(
            *(
                F.sum(F.col("log_return") * F.col(vector_col)[i])
                for i in range(num_probes)
            )
        )

    converged = []
    while not converged or not state.isEmpty():
        by_minute = matrix.join(
            state.select(*_MEMBER_KEY, "probe"), _MEMBER_KEY
        ).groupBy("market", "minute")
        scores = by_minute.agg(weighted_sums("probe").alias("score"))
        by_symbol = matrix.join(scores, ["market", "minute"]).groupBy(*_MEMBER_KEY)
        step_input = state.join(
            by_symbol.agg(weighted_sums("score").alias("probe_image")), _MEMBER_KEY
        )
        state = materialize(
            step_input.groupBy("market").applyInPandas(
                _rayleigh_ritz_step, _STATE_SCHEMA
            ),
            "factors",
        )
        converged.append(state.where(F.isnull("probe")))
        state = state.where(F.isnotnull("probe"))
    return reduce(DataFrame.union, converged).select(
        *_MEMBER_KEY, "loading", "explained_share"
    )


def _rayleigh_ritz_step(market: pd.DataFrame) -> pd.DataFrame:
    """Compute the leading Ritz vectors in the span of the basis and probes.

    Their orthonormalized residuals become the next probes. The ``*_image`` columns hold the
    corresponding vectors multiplied by the Gram matrix of the returns.
    """
    market = market.sort_values("symbol")
    basis, probe, basis_image, probe_image = (
        np.stack(market[name])
        for name in ("basis", "probe", "basis_image", "probe_image")
    )
    subspace, singular_values, vt = np.linalg.svd(
        np.hstack((basis, probe)), full_matrices=False
    )
    rank = np.count_nonzero(singular_values > _RANK_TOLERANCE * singular_values[0])
    subspace_image = (
        np.hstack((basis_image, probe_image)) @ vt[:rank].T / singular_values[:rank]
    )
    subspace = subspace[:, :rank]

    eigvals, eigvecs = np.linalg.eigh(subspace.T @ subspace_image)
    top_indices = np.argsort(-eigvals)[: _MAX_BASIS_BLOCKS * probe.shape[1]]
    eigvals = eigvals[top_indices]
    eigvecs = eigvecs[:, top_indices]
    basis = subspace @ eigvecs
    basis_image = subspace_image @ eigvecs
    residuals = (basis_image - basis * eigvals)[:, : probe.shape[1]]

    new_directions = np.linalg.qr(np.hstack((basis, residuals)))[0][:, basis.shape[1] :]
    probe = np.pad(
        new_directions, ((0, 0), (0, probe.shape[1] - new_directions.shape[1]))
    )
    converged = (
        rank == len(market)
        or np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * eigvals[0]
    )
    return market[[*_MEMBER_KEY, "squares"]].assign(
        loading=basis[:, 0] if basis[:, 0].sum() >= 0 else -basis[:, 0],
        explained_share=eigvals[0] / market["squares"].sum(),
        basis=list(basis),
        basis_image=list(basis_image),
        probe=None if converged else list(probe),
    )
