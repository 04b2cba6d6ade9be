"""Market-wide search for tickers with near-identical returns, using locality-sensitive hashing (LSH).

To avoid comparing all pairs, vectors are hashed with random hyperplanes (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Tickers collide only if all bits of some band match. A collision
becomes a candidate only if the 512-bit sketches are also close in Hamming distance. Exact cosine similarities are then
computed as matrix products over tiles, so a large cluster of near-duplicates does not shuffle its vectors once per pair.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    least,
    posexplode,
    struct,
    xxhash64,
)

from tickerlake.analytics.vectors import (
    get_batch_days,
    to_dense_matrix,
    filter_informative_vectors,
    build_return_vectors,
    normalise_rows,
)
from tickerlake.operators.matrices import matrix_to_list_array
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.operators.tiles import (
    TILE_KEY,
    get_unique_pair_indices,
    assign_blocks,
    replicate_to_tiles,
    get_tile_indices,
    with_tile,
)
from tickerlake.sources.workspace import materialize

SIMILARITY_THRESHOLD = 0.9
BLOCK_SIZE = 1_024

_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS
# Probability that a pair exactly at the threshold collides in no band. It drops quickly for more similar pairs.
_FALSE_NEGATIVE_RATE = 0.001
# Probability that two unrelated stocks get the same hash bit, allowing for their shared market movement.
_RANDOM_BIT_MATCH_PROBABILITY = 0.62
_TARGET_COLLISIONS_PER_BAND = 16
_MAX_BROADCAST_SKETCHES = 200_000


@dataclass(frozen=True)
class LshBanding:
    bands: int
    planes_per_band: int
    max_differing_bits: int

    @property
    def band_mask(self) -> int:
        return (1 << self.planes_per_band) - 1


def choose_lsh_banding(vector_count: int, threshold: float) -> LshBanding:
    """Choose LSH parameters, widening bands as `vector_count` grows to limit a ticker's random collisions per band."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    mismatch_prob = math.acos(min(threshold, 0.9999)) / math.pi
    planes_per_band = math.ceil(
        math.log(
            max(vector_count / _TARGET_COLLISIONS_PER_BAND, 2),
            1 / _RANDOM_BIT_MATCH_PROBABILITY,
        )
    )
    band_count = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE)
        / math.log1p(-((1 - mismatch_prob) ** planes_per_band))
    )
    five_sigma = 5 * math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
    return LshBanding(
        max(band_count, _SKETCH_WORDS),
        planes_per_band,
        math.ceil(_SKETCH_BITS * mismatch_prob + five_sigma),
    )


def find_similar_pairs(
    returns: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs whose returns have cosine similarity >= `threshold`, with no false positives and rare false negatives."""
    vectors = materialize(filter_informative_vectors(build_return_vectors(returns)))
    banding = choose_lsh_banding(vectors.count(), threshold)
    signatures = vectors.mapInArrow(
        lambda batches: _compute_signatures(batches, banding),
        "ticker string, sketch array<bigint>, bands array<bigint>",
    )
    candidate_pairs = materialize(
        _find_candidate_pairs(materialize(signatures), banding, block_size)
    )
    tiles = vectors.join(
        broadcast_if_small(
            materialize(_build_covering_tiles(candidate_pairs, block_size))
        ),
        "ticker",
    ).groupBy(*TILE_KEY)
    return tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, threshold),
        "ticker_a string, ticker_b string, similarity double",
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], banding: LshBanding
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's sketch and band values. The first bands reuse the low bits of one sketch word each."""
    extra_band_count = banding.bands - _SKETCH_WORDS

    @cache
    def generate_plane_components(day: int) -> np.ndarray:
        """Generate hyperplane components seeded by day, so all tasks use the same planes without a broadcast."""
        rng = np.random.default_rng(day % 2**32)
        return rng.standard_normal(
            _SKETCH_BITS + extra_band_count * banding.planes_per_band, dtype=np.float32
        )

    for batch in batches:
        days = get_batch_days(batch)
        planes = np.stack([generate_plane_components(day) for day in days.tolist()])
        hash_bits = (
            normalise_rows(to_dense_matrix(batch, days)).astype(np.float32) @ planes > 0
        )
        sketch = np.packbits(hash_bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
        extra_band_bits = hash_bits[:, _SKETCH_BITS:].reshape(
            batch.num_rows, extra_band_count, banding.planes_per_band
        )
        bands = np.hstack(
            [
                sketch & banding.band_mask,
                extra_band_bits @ (1 << np.arange(banding.planes_per_band)),
            ]
        )
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "sketch": matrix_to_list_array(sketch),
                "bands": matrix_to_list_array(bands),
            }
        )


def _find_candidate_pairs(
    signatures: DataFrame, banding: LshBanding, block_size: int
) -> DataFrame:
    """Find distinct pairs that share a bucket and have similar sketches. Skewed buckets are split across tiles.

    Buckets are counted and split on narrow rows. Sketches are then joined to the remaining rows for one shuffle by tile.
    """
    band_values = signatures.select(
        "ticker", posexplode("bands").alias("band", "value")
    )
    buckets = band_values.select(
        "ticker", "band", xxhash64("band", "value").alias("bucket")
    )
    sketches = broadcast_if_small(
        signatures.select("ticker", "sketch"), _MAX_BROADCAST_SKETCHES
    )
    members = replicate_to_tiles(
        assign_blocks(buckets, "bucket", "ticker", block_size)
    ).join(sketches, "ticker")
    member = struct("ticker", "sketch", "in_rows", "in_columns")
    # Repartition explicitly, or Spark would reuse the bucket partitioning and keep a bucket's tiles in one partition.
    tile_cols = "bucket", "band", *TILE_KEY
    tiles = (
        members.repartition(*tile_cols)
        .groupBy(*tile_cols)
        .agg(collect_list(member).alias("members"))
    )

    def explode_side(df: DataFrame, flag: str, name: str) -> DataFrame:
        exploded = df.withColumn("member", explode("members")).filter(
            col("member")[flag]
        )
        return exploded.withColumns(
            {name: col("member.ticker"), f"{name}_sketch": col("member.sketch")}
        )

    xor_words = [
        col("one_sketch")[i].bitwiseXOR(col("other_sketch")[i])
        for i in range(_SKETCH_WORDS)
    ]
    # Near-duplicates collide in almost every band. Skip pairs that already collided in an earlier sketch-derived band.
    earlier_collisions = (
        (col("band") > band) & (word.bitwiseAND(banding.band_mask) == 0)
        for band, word in enumerate(xor_words)
    )
    return (
        explode_side(explode_side(tiles, "in_rows", "one"), "in_columns", "other")
        .filter((col("tile_row") < col("tile_column")) | (col("one") < col("other")))
        .filter(
            ~reduce(operator.or_, earlier_collisions)
            & (sum(map(bit_count, xor_words)) <= banding.max_differing_bits)
        )
        .select(
            least("one", "other").alias("ticker"),
            greatest("one", "other").alias("partner"),
        )
        .distinct()
    )


def _build_covering_tiles(pairs: DataFrame, block_size: int) -> DataFrame:
    """Assign tickers to tiles so that one tile covers each pair. Tickers with the same minimum neighbour share blocks."""
    symmetric_pairs = pairs.union(pairs.select("partner", "ticker"))
    ticker_leaders = symmetric_pairs.groupBy("ticker").agg(
        least("ticker", F.min("partner")).alias("leader")
    )
    block_assignments = assign_blocks(
        ticker_leaders, "leader", "ticker", block_size, min_group_size=1
    )
    blocks = block_assignments.select(
        "ticker", xxhash64("leader", "block").alias("block")
    )
    partner_blocks = (
        symmetric_pairs.join(blocks.toDF("partner", "partner_block"), "partner")
        .drop("partner")
        .distinct()
    )
    return with_tile(partner_blocks.join(blocks, "ticker"))


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("ticker")
    unit_vectors = normalise_rows(to_dense_matrix(tile, get_batch_days(tile)))
    rows, columns = get_tile_indices(tile)
    similarities = np.minimum(unit_vectors[rows] @ unit_vectors[columns].T, 1)
    pair_indices = get_unique_pair_indices(similarities >= threshold, rows, columns)
    tickers_a, tickers_b = (
        tile["ticker"].take(indices)
        for indices in np.sort(
            [rows[pair_indices[0]], columns[pair_indices[1]]], axis=0
        )
    )
    return pa.table(
        {
            "ticker_a": tickers_a,
            "ticker_b": tickers_b,
            "similarity": similarities[pair_indices],
        }
    )
