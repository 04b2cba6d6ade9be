"""Daily return vectors, one row per ticker, for analyses that run linear algebra on the executors.

Each vector consists of the unsorted parallel arrays `days` and `returns`, with at most one element per calendar day.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, exists, explode, size

from tickerlake.functions.dates import epoch_day

MIN_RETURNS = 120


def build_return_vectors(returns: DataFrame) -> DataFrame:
    # The arrays stay aligned because neither column is ever null and both are collected in the same aggregation.
    days = collect_list(epoch_day("trade_date"))
    log_returns = collect_list("log_return")
    return returns.groupBy("ticker").agg(
        days.alias("days"), log_returns.alias("returns")
    )


def filter_informative_vectors(
    vectors: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return vectors with at least `min_returns` elements and at least one non-zero return."""
    return vectors.filter(
        (size("returns") >= min_returns) & exists("returns", lambda value: value != 0)
    )


def collect_distinct_days(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct epoch days of all vectors to the driver, at most one value per calendar day."""
    return np.sort(
        vectors.select(explode("days")).distinct().toArrow().column(0).to_numpy()
    )


def get_batch_days(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the sorted distinct epoch days in a batch of vectors."""
    return np.sort(np.asarray(pc.unique(pc.list_flatten(batch["days"]))))


def to_dense_matrix(
    batch: pa.RecordBatch | pa.Table, days: np.ndarray, missing: float = 0.0
) -> np.ndarray:
    """Convert a batch of vectors to a matrix with one column per day. `days` must include every day in the batch."""
    row_indices = np.repeat(
        np.arange(batch.num_rows), np.asarray(pc.list_value_length(batch["days"]))
    )
    column_lookup = np.zeros(days[-1] - days[0] + 1, dtype=np.int64)
    column_lookup[days - days[0]] = np.arange(len(days))
    column_indices = column_lookup[np.asarray(pc.list_flatten(batch["days"])) - days[0]]
    matrix = np.full((batch.num_rows, len(days)), missing)
    matrix[row_indices, column_indices] = np.asarray(pc.list_flatten(batch["returns"]))
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
