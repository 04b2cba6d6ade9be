"""Distributed summation of fixed-size matrices computed from a DataFrame's rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_CELLS = 2**24
# Computing a partial sum takes several times the memory of its input, and Spark batches hold thousands of wide rows.
MAX_BATCH_BYTES = 2**21

_MATRIX_ROW_SCHEMA = "row int, cells array<double>"


def sum_matrices(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the sum of `map_batch(batch)` over all record batches.

    Each task sums its own batches, the partial sums are merged by matrix row in a shuffle, and only the total is
    collected. Its size is checked against `MAX_CELLS` and does not depend on the number of input rows.
    """
    if shape[0] * shape[1] > MAX_CELLS:
        raise ValueError(
            f"a matrix of shape {shape} is too large to hold in one process"
        )

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _matrix_to_batch(
            sum(map(map_batch, _slice_batches(batches)), np.zeros(shape))
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _matrix_to_batch(_batches_to_matrix(batches, shape))

    totals_df = (
        df.mapInArrow(compute_partial_sum, _MATRIX_ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(merge_partial_sums, _MATRIX_ROW_SCHEMA)
    )
    return _batches_to_matrix(totals_df.toArrow().to_batches(), shape)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of at most roughly `MAX_BATCH_BYTES`."""
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * MAX_BATCH_BYTES // max(1, batch.nbytes)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _matrix_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
    return pa.record_batch(
        {"row": nonzero_rows, "cells": matrix_to_list_array(matrix[nonzero_rows])}
    )


def _batches_to_matrix(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        cells = batch["cells"].flatten().to_numpy().reshape(-1, shape[1])
        for row_index, values in zip(batch["row"].to_numpy(), cells, strict=True):
            total[row_index] += values
    return total


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
