"""Leading common factors of daily returns across all tickers, from uncentred principal component analysis (PCA).

The decomposed matrix M is the mean outer product of the tickers' unit return vectors. It is days by days and is never
materialized: each pass over the vectors multiplies M by a tall, skinny block, until the estimated factors converge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date

from tickerlake.analytics.vectors import (
    collect_distinct_days,
    to_dense_matrix,
    filter_informative_vectors,
    build_return_vectors,
    normalise_rows,
)
from tickerlake.operators.matrices import sum_matrices
from tickerlake.sources.workspace import materialize

FACTOR_COUNT = 3

_OVERSAMPLING_VECTORS = 29
_TOLERANCE = 1e-6
_FACTORS_SCHEMA = pa.schema(
    {
        "factor_number": pa.int32(),
        "day": pa.int32(),
        "factor_value": pa.float64(),
        "explained_share": pa.float64(),
    }
)


def compute_risk_factors(
    returns_df: DataFrame, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """Return each factor's value on every date that has a return, along with its explained variance ratio."""
    all_vectors_df = materialize(build_return_vectors(returns_df))
    vectors_df = filter_informative_vectors(all_vectors_df)
    vector_count = vectors_df.count()
    factors = _FACTORS_SCHEMA.empty_table()
    if vector_count:
        days = collect_distinct_days(all_vectors_df)
        eigenvalues, loadings = _block_lanczos(
            vectors_df, vector_count, days, factor_count
        )
        # An eigenvector's sign is arbitrary. Make its largest-magnitude entry positive for deterministic output.
        loadings = loadings * np.sign(
            loadings[np.abs(loadings).argmax(axis=0), range(len(eigenvalues))]
        )
        factor_numbers = np.arange(1, len(eigenvalues) + 1)
        columns = (
            factor_numbers.repeat(len(days)),
            np.tile(days, len(eigenvalues)),
            loadings.T.ravel(),
            eigenvalues.repeat(len(days)),
        )
        factors = pa.table(list(columns), schema=_FACTORS_SCHEMA)
    trade_date = date_from_unix_date("day").cast("timestamp_ntz").alias("trade_date")
    factors_df = returns_df.sparkSession.createDataFrame(factors)
    return factors_df.select(
        "factor_number", trade_date, "factor_value", "explained_share"
    )


def _multiply_gram_matrix(
    vectors_df: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix (the sum of the unit vectors' outer products) by `block`."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalise_rows(to_dense_matrix(batch, days))
        return unit_vectors.T @ (unit_vectors @ block)

    return sum_matrices(vectors_df, multiply_batch, block.shape)


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1][:k], eigenvectors[:, ::-1][:, :k]


def _block_lanczos(
    vectors_df: DataFrame, vector_count: int, days: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top `k` eigenpairs with block Lanczos, extending the basis with Ritz residuals until convergence."""
    block_size = k + _OVERSAMPLING_VECTORS
    basis = gram_products = np.empty((len(days), 0))
    residuals = np.random.default_rng(0).standard_normal((len(days), block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_products = np.hstack(
            [
                gram_products,
                _multiply_gram_matrix(vectors_df, days, block) / vector_count,
            ]
        )
        eigenvalues, rotation = _top_eigenpairs(basis.T @ gram_products, block_size)
        residuals = gram_products @ rotation - basis @ rotation * eigenvalues
        if np.linalg.norm(residuals[:, :k], axis=0).max() <= _TOLERANCE:
            return eigenvalues[:k], basis @ rotation[:, :k]
