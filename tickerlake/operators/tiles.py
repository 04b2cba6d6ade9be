"""Partition pairwise comparisons within a group into tiles of bounded size.

A group's members are hashed into blocks. Each pair of blocks forms a tile that is processed by one task, so a group of
any size is distributed across the cluster and each pair of members is compared in exactly one tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_KEY = ("tile_row", "tile_column")


def assign_blocks(
    members_df: DataFrame,
    group_col: str,
    member_col: str,
    block_size: int,
    min_group_size: int = 2,
) -> DataFrame:
    """Add `block` and the group's `block_count`. Single-member groups have no pairs and are dropped by default."""
    group_sizes_df = (
        members_df.groupBy(group_col).count().filter(col("count") >= min_group_size)
    )
    block_counts_df = group_sizes_df.select(
        group_col, ceil(col("count") / block_size).cast("int").alias("block_count")
    )
    return members_df.join(block_counts_df, group_col).withColumn(
        "block", pmod(xxhash64(member_col), "block_count").cast("int")
    )


def replicate_to_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate each member to every tile in its group that includes its block."""
    block_ids = explode(sequence(lit(0), col("block_count") - 1))
    return with_tile(
        blocked_df.withColumn("partner_block", block_ids).drop("block_count")
    )


def with_tile(block_pairs_df: DataFrame) -> DataFrame:
    """Replace `block` and `partner_block` with tile coordinates and row/column membership flags."""
    block = col("block")
    partner_block = col("partner_block")
    tile_cols = {
        "tile_row": least(block, partner_block),
        "tile_column": greatest(block, partner_block),
        "in_rows": block <= partner_block,
        "in_columns": block >= partner_block,
    }
    return block_pairs_df.withColumns(tile_cols).drop("block", "partner_block")


def get_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's row members and column members."""
    return np.flatnonzero(np.asarray(tile["in_rows"])), np.flatnonzero(
        np.asarray(tile["in_columns"])
    )


def get_unique_pair_indices(
    mask: np.ndarray, row_indices: np.ndarray, column_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of the cells selected by `mask`, using only the strict upper triangle for diagonal tiles."""
    return np.nonzero(
        np.triu(mask, 1) if np.array_equal(row_indices, column_indices) else mask
    )
