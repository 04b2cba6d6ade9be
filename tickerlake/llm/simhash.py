"""Near-duplicate detection using SimHash fingerprints, LSH bucketing and pivot filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. Candidate pairs are pruned with this lower bound, and only the remaining pairs are verified.

Comparisons run within LSH buckets (the `cell` column). The 64 bits are split into blocks, and near duplicates differ in
at most `max_distance` of them; a bucket holds the distinct fingerprints that match on one combination of the remaining
blocks. Large buckets are tiled across tasks, and oversized buckets are split into sub-buckets. Each tile emits only
enough edges to connect its matches. No pair within `max_distance` is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickerlake.llm.arrays import get_bytes_and_offsets, sizes_to_offsets, concat_ranges
from tickerlake.llm.frames import (
    document_key,
    skew_safe_join,
    make_text_udf,
    unique_column_name,
)
from tickerlake.operators.components import connected_components, contract_edges
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.operators.tiles import TILE_KEY, assign_blocks, replicate_to_tiles
from tickerlake.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
PIVOT_COUNT = 24
# Tile side length, target maximum of unrelated fingerprints per bucket, and hard limit on bucket size.
TILE_SIZE = 1024
CELL_SIZE = 128
MAX_CELL_SIZE = 32 * TILE_SIZE


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; every occurrence counts.
    A shorter text forms a single shingle. Returns 0 for text that is null or has no words.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(coalesce(text, lit("")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the minimum `doc_id` in the
    connected component. Texts without words have fingerprint 0 and are grouped like any others. Duplicate rows are
    preserved. `component_id` is null only if every `doc_id` in the group is null. Other columns are ignored.
    Texts are never truncated. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the one with the lowest `doc_id`, with all columns."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    canonical_keys = (
        groups.filter(col("key") == col("leader"))
        .select(col("key").alias(key_col))
        .distinct()
    )
    # Spark also drops duplicate rows before the shuffle, and the join reuses that shuffle.
    row_num = row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    ranked = docs.withColumn(key_col, document_key()).withColumn(row_num_col, row_num)
    return (
        ranked.filter(col(row_num_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within `max_distance`."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    bucketed = reduce(DataFrame.union, _assign_lsh_buckets(fingerprints, max_distance))
    # Repartition explicitly, or Spark would reuse the `cell` partitioning and run a large bucket's tiles in one task.
    tiles = replicate_to_tiles(
        assign_blocks(bucketed, "cell", "fingerprint", tile_size)
    ).repartition("cell", *TILE_KEY)
    tile_inputs = tiles.groupBy("cell", *TILE_KEY).agg(
        collect_list(when(col("in_rows"), col("fingerprint"))).alias("rows"),
        collect_list(when(col("in_columns"), col("fingerprint"))).alias("columns"),
    )
    find_edges = partial(_find_edges_in_tiles, max_distance=max_distance)
    return tile_inputs.select("rows", "columns").mapInArrow(
        find_edges, "first bigint, second bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `fingerprint`, `component_id` and `leader` (the canonical row's key)."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
    unique_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    # Materialize first: two Python steps in one task would double an executor's workers for the rest of the session.
    edges = materialize(find_near_duplicate_edges(unique_fingerprints, max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = unique_fingerprints.join(components, "fingerprint", "left")
    assignments = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = assignments.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    groups = skew_safe_join(
        assignments, canonical_docs, "component", col("fingerprint")
    ).select(
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        col("leader.key").alias("leader"),
    )
    return skew_safe_join(hashed_docs, groups, "fingerprint", col("key"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    # Normalize whitespace to a single space after each word so every shingle is a contiguous slice.
    padded = np.insert(data, offsets[1:], 0x20)
    is_space = (padded == 0x20) | ((padded >= 0x09) & (padded <= 0x0D))
    is_word_end = is_space & ~np.roll(is_space, 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    padded[is_space] = 0x20
    normalized = padded[~is_space | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalized == 0x20) + 1)

    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_idx = concat_ranges(word_offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    content = normalized.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(content[start:end], HASH_SEED) for start, end in bounds], "<u8"
    )

    bit_counts = np.zeros((len(texts), 64), np.int32)
    for row, hash_bytes in enumerate(
        np.split(hashes.view(np.uint8), 8 * sizes_to_offsets(shingle_counts)[1:-1])
    ):
        np.unpackbits(hash_bytes, bitorder="little").reshape(-1, 64).sum(
            axis=0, out=bit_counts[row]
        )
    return pa.array(
        np.packbits(bit_counts > shingle_counts[:, None] // 2, bitorder="little").view(
            "<i8"
        )
    )


def _assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int
) -> Iterator[DataFrame]:
    """Yield (`cell`, `fingerprint`) DataFrames such that every near-duplicate pair shares a bucket of bounded size.

    Large clusters of near duplicates produce oversized buckets, which are split again on blocks of their unmasked bits.
    """
    bucket_id = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    refined_masks = expr(f"""transform(sequence(0, {max_distance}), block -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(mask, bit) = 0), (bit, i) -> i % {max_distance + 1} = block),
        mask, (wider, bit) -> wider | shiftleft(1L, bit)
    ))""")
    masks = lit(_build_lsh_masks(fingerprints.count(), max_distance))
    bucketed = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn("cell", bucket_id)
    while True:
        oversized = (
            bucketed.groupBy("cell", "mask")
            .count()
            .filter(col("count") > MAX_CELL_SIZE)
        )
        hot_buckets = materialize(
            oversized.select("cell", refined_masks.alias("finer"))
        )
        if hot_buckets.isEmpty():
            yield bucketed.select("cell", "fingerprint")
            return
        hot_buckets = broadcast_if_small(hot_buckets)
        yield bucketed.join(hot_buckets, "cell", "left_anti").select(
            "cell", "fingerprint"
        )
        refined = bucketed.join(hot_buckets, "cell").select(
            "fingerprint", explode("finer").alias("mask")
        )
        bucketed = materialize(refined).withColumn("cell", bucket_id)


def _build_lsh_masks(count: int, max_distance: int) -> np.ndarray:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one mask.

    More blocks give more masks, each more selective. Uses the fewest that keep buckets small for `count` fingerprints.
    """
    n_blocks = max_distance + 1
    while count > CELL_SIZE * 2 ** (64 * (n_blocks - max_distance) / n_blocks):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)],
        np.uint64,
    ).view(np.int64)


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(HASH_SEED).integers(
        2**64, size=(PIVOT_COUNT, 1), dtype=np.uint64
    )
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for tile in zip(batch["rows"], batch["columns"], strict=True):
            rows, columns = (side.values.to_numpy().view(np.uint64) for side in tile)
            row_pivot_dists, col_pivot_dists = (
                np.bitwise_count(side ^ pivots).view(np.int8)
                for side in (rows, columns)
            )
            lower_bounds = np.abs(
                row_pivot_dists[:, :, None] - col_pivot_dists[:, None, :]
            ).max(axis=0, initial=0)
            row_idx, col_idx = np.nonzero(lower_bounds <= max_distance)
            distances = np.bitwise_count(rows[row_idx] ^ columns[col_idx])
            is_match = (distances > 0) & (distances <= max_distance)
            if is_match.any():
                edges.append(
                    np.vstack(
                        contract_edges(
                            rows[row_idx[is_match]], columns[col_idx[is_match]]
                        )
                    )
                )
        yield pa.record_batch(
            list(np.hstack(edges).view(np.int64)), names=["first", "second"]
        )
