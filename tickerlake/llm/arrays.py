"""Arrow and NumPy helpers for processing a task's rows in blocks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
MAX_PENDING_COUNTS = 500_000
# An odd number with well-mixed bits (2^64 divided by the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices that fit in `block_bytes`, not counting the last text of each slice.

    Texts are never split and must not be null.
    """
    sizes = pc.binary_length(texts).to_numpy()
    block_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*block_starts.tolist(), len(texts)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the byte size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["text"], block_bytes)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group `values` into `num_groups` lists. The values must already be sorted by group ID."""
    return build_list_array(
        values, sizes_to_offsets(np.bincount(group_ids, minlength=num_groups))
    )


def find_indices(values: pa.Array, lookup_keys: pa.Array) -> np.ndarray:
    """Return the index in `values` of each lookup key, or -1 if it is missing. The keys must be distinct.

    The hash table is built from `lookup_keys`, which is expected to be the smaller array.
    """
    key_indices = (
        pc.index_in(values, lookup_keys.cast(values.type)).fill_null(-1).to_numpy()
    )
    indices = np.full(len(lookup_keys), -1)
    indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return indices


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `window_size` values in O(log window_size) passes."""
    hashes = values.astype(np.uint64) * HASH_MULTIPLIER
    hashed_size = 1
    while hashed_size < window_size:
        step = min(hashed_size, window_size - hashed_size)
        left = hashes[:-step]
        hashes = ((left ^ (left >> np.uint64(29))) + hashes[step:]) * HASH_MULTIPLIER
        hashed_size += step
    return hashes


def preaggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Partially sum `count` by the other columns within a task (a map-side combine), flushing to bound memory use."""

    def sum_counts(chunks: list[pa.Table]) -> pa.Table:
        names = chunks[0].column_names
        groups = pa.concat_tables(chunks).group_by(
            [name for name in names if name != "count"], use_threads=False
        )
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .select(names)
        )

    pending: list[pa.Table] = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) > 2 * MAX_PENDING_COUNTS:
            pending = [sum_counts(pending)]
            if len(pending[0]) > MAX_PENDING_COUNTS:
                yield from pending.pop().to_batches(100_000)
    if pending:
        yield from sum_counts(pending).to_batches(100_000)
