"""Risk parity index weights, under which every member contributes an equal share of portfolio variance.

With the members' centred, unit-normalized returns as the rows of U, the exposures x solve `x * (U @ U.T @ x) == 1`.
The solver uses damped Newton iterations, which keep x positive (Spinu, "An Algorithm for Computing Risk Parity
Weights", 2013). An iteration needs no member-by-member matrix, only aggregates whose size depends solely on the number
of days. The same algorithm therefore works for any index size: a small index is solved in a single task, while a
larger one is split into blocks of members whose partial aggregates are summed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    bool_or,
    col,
    count,
    lit,
    try_divide,
    when,
    zip_with,
)

from tickerlake.analytics.vectors import (
    collect_distinct_days,
    to_dense_matrix,
    filter_informative_vectors,
    build_return_vectors,
    normalise_rows,
)
from tickerlake.operators.matrices import matrix_to_list_array
from tickerlake.operators.skew import salted_join
from tickerlake.operators.tiles import assign_blocks
from tickerlake.sources import files
from tickerlake.sources.tables import ParquetTable
from tickerlake.sources.workspace import materialize, get_shared_dir

BLOCK_SIZE = 10_000

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8
# Exposures diverge if some combination of the members has zero variance.
_MAX_EXPOSURE = 1e5
_EXPOSURES_SCHEMA = "url string, ticker string, length double, exposure double"


def compute_risk_parity_weights(
    members: DataFrame, returns: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return positive weights summing to 1 per index, for members with enough returns. Missing returns count as 0.

    If no solution exists because some combination of members has zero variance, all weights for that index are null.
    """
    all_vectors = materialize(build_return_vectors(returns))
    days = collect_distinct_days(all_vectors)
    vectors = filter_informative_vectors(all_vectors)
    member_blocks = materialize(
        assign_blocks(
            members.join(vectors, "ticker", "left_semi"), "url", "ticker", block_size, 1
        )
    )
    unit_vectors = vectors.mapInArrow(
        partial(_normalize_returns, days=days),
        "ticker string, length double, unit array<double>",
    )

    is_single_block = col("block_count") == 1
    single_block_members = salted_join(
        member_blocks.filter(is_single_block), unit_vectors, "ticker", ["url"]
    )
    exposure_dfs = [
        single_block_members.groupBy("url").applyInArrow(
            _solve_in_task, _EXPOSURES_SCHEMA
        )
    ]
    if not member_blocks.filter(~is_single_block).isEmpty():
        exposure_dfs += _solve_in_blocks(
            salted_join(
                member_blocks.filter(~is_single_block), unit_vectors, "ticker", ["url"]
            )
        )

    holdings = materialize(
        reduce(DataFrame.union, exposure_dfs).withColumn(
            "holding", try_divide("exposure", "length")
        )
    )
    totals = holdings.groupBy("url").agg(
        F.sum("holding").alias("total"), count("*").alias("member_count")
    )
    weight = when(col("member_count") == 1, 1.0).otherwise(
        col("holding") / col("total")
    )
    return holdings.join(totals, "url").select("url", "ticker", weight.alias("weight"))


def _normalize_returns(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = to_dense_matrix(batch, days)
        centred = values - values.mean(axis=1, keepdims=True)
        norms = np.linalg.norm(centred, axis=1)
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "length": norms,
                "unit": matrix_to_list_array(normalise_rows(centred)),
            }
        )


def _unit_matrix(members: pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(members["unit"])).reshape(len(members), -1)


def _compute_moments(unit_vectors: np.ndarray, exposures: np.ndarray) -> np.ndarray:
    """Return the sum of the exposure-weighted return vectors, stacked above the sum of their outer products."""
    weighted_returns = unit_vectors * exposures[:, None]
    return np.vstack(
        [weighted_returns.sum(axis=0), weighted_returns.T @ weighted_returns]
    )


def _compute_newton_direction(moments: np.ndarray) -> np.ndarray:
    """Solve for v such that `x * (U @ v) - 1` is the Newton step relative to x, using the Woodbury identity."""
    return np.linalg.solve(moments[1:] + np.eye(moments.shape[1]), 2 * moments[0])


def _solve_in_task(index: pa.Table) -> pa.Table:
    # Newton steps are rotation-invariant, so use QR to reduce the day dimension to at most the member count.
    unit_vectors = np.linalg.qr(_unit_matrix(index).T, mode="r").T
    exposures = np.ones(len(index))
    for _ in range(_MAX_ITERATIONS):
        step = (
            exposures
            * (
                unit_vectors
                @ _compute_newton_direction(_compute_moments(unit_vectors, exposures))
            )
            - 1
        )
        max_step = np.abs(step).max()
        exposures = exposures * (1 - step / (1 + max_step))
        if max_step <= _TOLERANCE or exposures.max() > _MAX_EXPOSURE:
            break
    solution = (
        pa.array(exposures)
        if max_step <= _TOLERANCE
        else pa.nulls(len(index), pa.float64())
    )
    return index.select(["url", "ticker", "length"]).append_column("exposure", solution)


def _solve_in_blocks(members: DataFrame) -> Iterator[DataFrame]:
    """Run distributed Newton iterations for all indexes together, yielding exposures as each index finishes.

    Each iteration is written to a table. A checkpoint would propagate the joins' size estimate, which grows unbounded.
    """
    spark = members.sparkSession
    previous_folder = None
    active = members.select(
        "url", "block", "ticker", "length", "unit", lit(1.0).alias("exposure")
    )
    exposure = col("exposure")
    step = col("step")
    max_step = col("largest")
    dot_product = aggregate(
        zip_with("unit", "direction", lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )
    for remaining_iterations in reversed(range(_MAX_ITERATIONS)):
        blocks = active.repartition("url", "block").groupBy("url", "block")
        moments = blocks.applyInArrow(
            _compute_block_moments, "url string, block int, moments binary"
        )
        directions = moments.groupBy("url").applyInArrow(
            _compute_block_directions, "url string, block int, direction array<double>"
        )
        joined = active.join(directions.hint("merge"), ["url", "block"])
        steps = joined.withColumn("step", exposure * dot_product - 1).drop("direction")
        folder = files.OwnedFolder(spark, get_shared_dir(spark))
        saved_steps = ParquetTable(spark, folder.path, dict(steps.dtypes)).overwrite(
            steps
        )
        if previous_folder:
            previous_folder.remove()
        index_stats = saved_steps.groupBy("url").agg(
            F.max(F.abs(step)).alias("largest"), F.max(exposure).alias("greatest")
        )
        has_ended = (
            (max_step <= _TOLERANCE)
            | (col("greatest") > _MAX_EXPOSURE)
            | lit(remaining_iterations == 0)
        )
        progress = materialize(index_stats.withColumn("has_ended", has_ended))
        updated = saved_steps.join(progress, "url").withColumn(
            "exposure", exposure * (1 - step / (1 + max_step))
        )
        some_ended, all_ended = progress.agg(
            bool_or("has_ended"), bool_and("has_ended")
        ).first()
        if some_ended:
            solution = when(max_step <= _TOLERANCE, exposure).alias("exposure")
            yield materialize(
                updated.filter("has_ended").select("url", "ticker", "length", solution)
            )
        if all_ended:
            folder.remove()
            return
        active = updated.filter("NOT has_ended").select(*active.columns)
        previous_folder = folder


def _compute_block_moments(block: pa.Table) -> pa.Table:
    moments = _compute_moments(_unit_matrix(block), block["exposure"].to_numpy())
    return block.select(["url", "block"])[:1].append_column(
        "moments", pa.array([moments.tobytes()])
    )


def _compute_block_directions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum an index's block moments and emit the shared Newton direction for each block."""
    blocks, total = [], 0
    for batch in batches:
        blocks += batch.select(["url", "block"]).to_pylist()
        total += sum(np.frombuffer(moments.as_buffer()) for moments in batch["moments"])
    direction = _compute_newton_direction(total.reshape(-1, int(len(total) ** 0.5)))
    schema = pa.schema(
        {"url": pa.string(), "block": pa.int32(), "direction": pa.list_(pa.float64())}
    )
    yield pa.RecordBatch.from_pylist(
        [{**block, "direction": direction} for block in blocks], schema
    )
