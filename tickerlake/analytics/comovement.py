"""Pairwise correlations between index members, and the connected components of highly correlated tickers.

To avoid a self-join, each index's correlation matrix is split into tiles. One task computes all of a tile's
correlations with a few matrix multiplications and emits only the pairs that the caller requested.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, greatest, least, size

from tickerlake.analytics.vectors import (
    get_batch_days,
    to_dense_matrix,
    build_return_vectors,
)
from tickerlake.operators.components import connected_components
from tickerlake.operators.skew import salted_join
from tickerlake.operators.tiles import (
    TILE_KEY,
    get_unique_pair_indices,
    assign_blocks,
    replicate_to_tiles,
    get_tile_indices,
)
from tickerlake.sources.workspace import materialize

MIN_COMMON_DAYS = 60
CORRELATION_THRESHOLD = 0.7
BLOCK_SIZE = 256

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_VARIANCE_STABILITY_THRESHOLD = 1e-4


def compute_pairwise_correlations(
    members: DataFrame,
    returns: DataFrame,
    min_correlation: float | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation over common days for tickers that share an index, with an optional minimum."""
    member_blocks = materialize(assign_blocks(members, "url", "ticker", block_size))
    vectors = build_return_vectors(returns).filter(size("returns") >= MIN_COMMON_DAYS)
    tiles = replicate_to_tiles(
        salted_join(member_blocks, vectors, "ticker", ["url"])
    ).groupBy("url", *TILE_KEY)
    pairs = tiles.applyInArrow(
        lambda tile: _correlate_tile(tile, min_correlation),
        "one string, other string, common_days bigint, correlation double",
    )
    # Deduplicate pairs that share several indexes. Each index yields the same correlation.
    return pairs.groupBy(
        least("one", "other").alias("ticker_a"),
        greatest("one", "other").alias("ticker_b"),
    ).agg(
        F.max("common_days").alias("common_days"),
        F.max("correlation").alias("correlation"),
    )


def _correlate_tile(tile: pa.Table, min_correlation: float | None) -> pa.Table:
    values = to_dense_matrix(tile, get_batch_days(tile), missing=np.nan)
    rows, columns = get_tile_indices(tile)
    valid_mask = (~np.isnan(values)).astype(float)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    x = centred[rows]
    mask_x = valid_mask[rows]
    y = centred[columns].T
    mask_y = valid_mask[columns].T

    common_days = mask_x @ mask_y
    pair_indices = get_unique_pair_indices(
        common_days >= MIN_COMMON_DAYS, rows, columns
    )
    left_indices = rows[pair_indices[0]]
    right_indices = columns[pair_indices[1]]
    count = common_days[pair_indices]

    sum_x = (x @ mask_y)[pair_indices]
    sum_y = (mask_x @ y)[pair_indices]
    sum_sq_x = (x**2 @ mask_y)[pair_indices]
    sum_sq_y = (mask_x @ y**2)[pair_indices]
    sum_sq_dev_x = sum_sq_x - sum_x**2 / count
    sum_sq_dev_y = sum_sq_y - sum_y**2 / count
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = ((x @ y)[pair_indices] - sum_x * sum_y / count) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    is_unstable = (sum_sq_dev_x < _VARIANCE_STABILITY_THRESHOLD * sum_sq_x) | (
        sum_sq_dev_y < _VARIANCE_STABILITY_THRESHOLD * sum_sq_y
    )
    for pair in np.flatnonzero(is_unstable):
        correlation[pair] = _compute_exact_correlation(
            values[left_indices[pair]], values[right_indices[pair]]
        )

    selected = (
        slice(None) if min_correlation is None else correlation >= min_correlation
    )
    return pa.table(
        {
            "one": tile["ticker"].take(left_indices[selected]),
            "other": tile["ticker"].take(right_indices[selected]),
            "common_days": count[selected].astype(np.int64),
            "correlation": pa.array(
                np.clip(correlation[selected], -1, 1), from_pandas=True
            ),
        }
    )


def _compute_exact_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Correlate one pair with a slower, numerically stable method. NaN if either is constant over the common days."""
    common_mask = ~np.isnan(x + y)
    x, y = x[common_mask], y[common_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def find_comovement_groups(
    members: DataFrame, returns: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Group linked tickers into connected components, where an edge is a correlation of at least `threshold`."""
    edges = materialize(
        compute_pairwise_correlations(members, returns, threshold).select(
            "ticker_a", "ticker_b"
        )
    )
    groups = connected_components(edges).toDF("ticker", "group_id")
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(explode(array("ticker_a", "ticker_b")).alias("ticker"))
    degrees = endpoints.groupBy("ticker").agg(F.count("*").alias("link_count"))
    return (
        groups.join(degrees, "ticker")
        .join(group_sizes, "group_id")
        .select("ticker", "group_id", "group_size", "link_count")
    )
