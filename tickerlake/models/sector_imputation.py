"""Impute each ticker's sector from its returns using a nearest-centroid classifier.

Tickers are hashed into folds, and each is compared only with sector centroids computed from the other folds. Every
prediction is therefore out-of-fold, so it can flag a mislabelled sector as well as fill in a missing one.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from tickerlake.analytics.vectors import (
    MIN_RETURNS,
    collect_distinct_days,
    to_dense_matrix,
    build_return_vectors,
    normalise_rows,
)
from tickerlake.models.evaluation import EvaluationResult
from tickerlake.operators.matrices import MAX_CELLS, sum_matrices
from tickerlake.operators.ranking import with_row_number
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.silver.dimensions import with_company_columns
from tickerlake.sources.workspace import materialize

NUM_FOLDS = 20

# Clip returns to this multiple of the ticker's mean absolute return so that one bad price cannot dominate.
_CLIP = 3


def impute_sectors(
    returns_df: DataFrame, companies_df: DataFrame, max_cells: int = MAX_CELLS
) -> EvaluationResult:
    """Return the known and predicted sector for each ticker with enough returns.

    Sector centroids are broadcast in chunks of at most `max_cells` values, and each ticker's best match is selected.
    """
    eligible_df = build_return_vectors(returns_df).filter(
        size("returns") >= MIN_RETURNS
    )
    vectors_df = materialize(
        with_company_columns(eligible_df, companies_df, "sector").withColumn(
            "fold", pmod(xxhash64("ticker"), NUM_FOLDS)
        )
    )
    sectors_df = with_row_number(
        vectors_df.select("sector").dropna().distinct(), ["sector"], "number"
    )
    sectors_df = materialize(sectors_df.withColumn("number", col("number") - 1))
    known_sectors_df = vectors_df.select("ticker", col("sector").alias("known_sector"))

    sector_count = sectors_df.count()
    if sector_count == 0:
        predictions_df = known_sectors_df.withColumn(
            "predicted_sector", col("known_sector")
        )
    else:
        days = collect_distinct_days(vectors_df)
        market_factor = normalise_rows(
            sum_matrices(
                vectors_df,
                lambda batch: _normalize_returns(batch, days).sum(axis=0),
                (1, len(days)),
            )[0]
        )
        labelled_df = vectors_df.join(broadcast_if_small(sectors_df), "sector")
        chunk_size = max(1, max_cells // (NUM_FOLDS * (len(days) + 1)))
        sector_chunks = (
            range(start, min(start + chunk_size, sector_count))
            for start in range(0, sector_count, chunk_size)
        )
        matches_df = reduce(
            DataFrame.union,
            (
                _find_nearest_sectors(
                    vectors_df, labelled_df, chunk, days, market_factor
                )
                for chunk in sector_chunks
            ),
        )
        best_matches_df = matches_df.groupBy("ticker").agg(
            min_by("number", struct(-col("score"), "number")).alias("number")
        )
        predicted_sectors_df = best_matches_df.join(sectors_df, "number").select(
            "ticker", col("sector").alias("predicted_sector")
        )
        predictions_df = materialize(
            known_sectors_df.join(predicted_sectors_df, "ticker", "left")
        )
    return EvaluationResult(predictions_df, _compute_holdout_accuracy(predictions_df))


def _normalize_returns(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    returns = to_dense_matrix(batch, days)
    clip_limit = (
        _CLIP
        * np.abs(returns).sum(axis=1, keepdims=True)
        / batch["days"].value_lengths().to_numpy()[:, None]
    )
    return normalise_rows(np.clip(returns, -clip_limit, clip_limit))


def _compute_residual_returns(
    batch: pa.RecordBatch, days: np.ndarray, market_factor: np.ndarray
) -> np.ndarray:
    """Remove the market component from each ticker's returns and scale the residuals to unit norm."""
    returns = _normalize_returns(batch, days)
    return normalise_rows(returns - np.outer(returns @ market_factor, market_factor))


def _find_nearest_sectors(
    vectors_df: DataFrame,
    labelled_df: DataFrame,
    sector_ids: range,
    days: np.ndarray,
    market_factor: np.ndarray,
) -> DataFrame:
    """Return each ticker's nearest sector among `sector_ids`, with the cosine similarity as `score`."""
    # The last column holds the member count per fold and sector.
    shape = NUM_FOLDS * len(sector_ids), len(days) + 1

    def compute_fold_sums(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        row_indices = (
            batch["fold"].to_numpy() * len(sector_ids)
            + batch["number"].to_numpy()
            - sector_ids.start
        )
        for row_index, residual in zip(
            row_indices,
            _compute_residual_returns(batch, days, market_factor),
            strict=True,
        ):
            sums[row_index] += np.append(residual, 1)
        return sums

    members_df = labelled_df.filter(
        col("number").between(sector_ids.start, sector_ids.stop - 1)
    )
    fold_sums = sum_matrices(members_df, compute_fold_sums, shape).reshape(
        NUM_FOLDS, len(sector_ids), -1
    )
    out_of_fold_sums = np.stack(
        [np.delete(fold_sums, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)]
    )
    broadcast_model = vectors_df.sparkSession.sparkContext.broadcast(
        (normalise_rows(out_of_fold_sums[..., :-1]), out_of_fold_sums[..., -1] > 0)
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, has_members = broadcast_model.value
        for batch in batches:
            residuals = _compute_residual_returns(batch, days, market_factor)
            folds = batch["fold"].to_numpy()
            scores = np.empty((batch.num_rows, len(sector_ids)))
            for fold in range(NUM_FOLDS):
                scores[folds == fold] = residuals[folds == fold] @ centroids[fold].T
            scores[~has_members[folds]] = -np.inf
            best_sector_ids = scores.argmax(axis=1) + sector_ids.start
            best_scores = scores.max(axis=1)
            matches = pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "number": best_sector_ids,
                    "score": best_scores,
                }
            )
            yield matches.filter(np.isfinite(best_scores))

    return vectors_df.mapInArrow(
        predict_batches, "ticker string, number bigint, score double"
    )


def _compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    is_correct = col("predicted_sector") == col("known_sector")
    sector_counts_df = (
        predictions_df.dropna(subset="known_sector")
        .groupBy("known_sector")
        .agg(count("*").alias("tickers"), count_if(is_correct).alias("right"))
    )
    return sector_counts_df.agg(
        F.sum("tickers").alias("labelled_tickers"),
        (F.sum("right") / F.sum("tickers")).alias("held_out_accuracy"),
        (F.max("tickers") / F.sum("tickers")).alias("commonest_sector_share"),
    )
