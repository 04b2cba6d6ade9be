"""Per-ticker GARCH(1,1) with variance targeting: the long-run variance is fixed at the mean squared return.

The likelihood can have several local maxima, so the fit runs a grid search and refines the best point by pattern search
with a shrinking step size. The daily variance recursion is vectorised across a chunk of tickers and their candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sqrt

from tickerlake.analytics.vectors import (
    get_batch_days,
    to_dense_matrix,
    filter_informative_vectors,
    build_return_vectors,
)
from tickerlake.settings import TRADING_DAYS_PER_YEAR

MIN_RETURNS = 250

_GRID_STEPS = 20
_REFINEMENTS = 20
_MAX_PERSISTENCE = 0.9999
# Directions in (alpha, beta). The diagonals follow the constant-persistence ridge; the first keeps the current point.
_SEARCH_DIRECTIONS = np.array(
    [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
)
# Number of (ticker, candidate) pairs per chunk, small enough to fit in the CPU cache.
_CELLS_PER_CHUNK = 16_384
# Number of variances multiplied together before taking the logarithm, small enough to avoid overflow.
_DAYS_PER_LOGARITHM = 32

_FIT_SCHEMA = (
    "ticker string, return_count bigint, long_run_variance double, "
    "alpha double, beta double, log_likelihood double, next_variance double"
)


def fit_garch(returns_df: DataFrame) -> DataFrame:
    """Return each ticker's fitted parameters, log-likelihood, and annualised next-day volatility forecast."""
    vectors_df = filter_informative_vectors(
        build_return_vectors(returns_df), MIN_RETURNS
    )
    fits_df = vectors_df.mapInArrow(_fit_batches, _FIT_SCHEMA)
    return fits_df.withColumn(
        "next_volatility", sqrt(fits_df.next_variance * TRADING_DAYS_PER_YEAR)
    ).drop("next_variance")


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["returns"].value_lengths().to_numpy().astype(np.int64)
        return_matrix = to_dense_matrix(batch, get_batch_days(batch), missing=np.nan)
        squared_returns = return_matrix[~np.isnan(return_matrix)] ** 2
        variance = np.add.reduceat(squared_returns, np.cumsum(counts) - counts) / counts

        # After scaling by the long-run variance, a squared return of 1 leaves the variance at its initial value of 1
        # and adds exactly 1 to the cost. Shorter series can therefore be left-padded with ones.
        padding = counts.max() - counts
        scaled_squares = np.ones((len(counts), counts.max()))
        scaled_squares[np.arange(counts.max()) >= padding[:, None]] = (
            squared_returns / np.repeat(variance, counts)
        )

        best_params, cost, next_scaled_variance = _optimize_parameters(scaled_squares)
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "return_count": counts,
                "long_run_variance": variance,
                "alpha": best_params[:, 0],
                "beta": best_params[:, 1],
                "log_likelihood": -0.5
                * (cost - padding + counts * np.log(2 * np.pi * variance)),
                "next_variance": next_scaled_variance * variance,
            }
        )


def _optimize_parameters(
    scaled_squares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best (alpha, beta) found, its cost, and the next-day variance per row of scaled squared returns."""
    ticker_indices = np.arange(len(scaled_squares))
    grid = (
        np.array([(a, b) for a in range(_GRID_STEPS) for b in range(_GRID_STEPS - a)])
        / _GRID_STEPS
    )
    costs, _ = _compute_costs(
        scaled_squares, np.broadcast_to(grid, (len(scaled_squares), *grid.shape))
    )
    best_params = grid[costs.argmin(axis=1)]
    step_size = np.full(len(scaled_squares), 0.5 / _GRID_STEPS)
    for _ in range(_REFINEMENTS):
        candidates = (
            best_params[:, None] + step_size[:, None, None] * _SEARCH_DIRECTIONS
        )
        is_valid = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= _MAX_PERSISTENCE
        )
        candidates = np.where(is_valid[..., None], candidates, best_params[:, None])
        costs, next_variances = _compute_costs(scaled_squares, candidates)
        best_direction = costs.argmin(axis=1)
        best_params = candidates[ticker_indices, best_direction]
        step_size[best_direction == 0] /= 2
    return (
        best_params,
        costs[ticker_indices, best_direction],
        next_variances[ticker_indices, best_direction],
    )


def _compute_costs(
    scaled_squares: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of `ln h + r^2 / h` over all days, and the next-day variance `h`, per ticker and candidate."""
    costs = np.zeros(candidates.shape[:2])
    next_variances = np.ones(candidates.shape[:2])
    chunk_size = max(1, _CELLS_PER_CHUNK // candidates.shape[1])
    for chunk_start in range(0, len(scaled_squares), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        alpha = candidates[chunk, :, 0].copy()
        beta = candidates[chunk, :, 1].copy()
        omega = 1 - alpha - beta
        cost = costs[chunk]
        variance = next_variances[chunk]
        squares_by_day = np.ascontiguousarray(scaled_squares[chunk].T)[..., None]
        for start_day in range(0, len(squares_by_day), _DAYS_PER_LOGARITHM):
            variance_product = np.ones_like(variance)
            for squared_return in squares_by_day[
                start_day : start_day + _DAYS_PER_LOGARITHM
            ]:
                variance_product *= variance
                cost += squared_return / variance
                variance *= beta
                variance += omega + alpha * squared_return
            cost += np.log(variance_product)
    return costs, next_variances
