"""Exponential moving average (EMA) implemented with window functions only."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, last, lit, row_number, when

from tickerlake.functions.columns import before, cumulative_window

_MIN_WEIGHT = 1e-290


def with_exponential_moving_average(
    df: DataFrame, value: Column, decay: float, key: str, order_by: str, output_col: str
) -> DataFrame:
    """Add the EMA `m[t] = decay * m[t-1] + (1 - decay) * value[t]`, seeded with each key's first value.

    The recurrence unrolls to `decay^t` times a running sum of `value[i] / decay^i`. To avoid overflow on long series,
    the exponent resets in each block, and the previous block's result is carried forward. Blocks are as long as the
    range of a double allows, so anything older has a weight below 1e-290. Values must be below about 1e15.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_length = max(1, int(math.log(_MIN_WEIGHT, decay)))
    series_window = Window.partitionBy(key).orderBy(order_by)
    block_window = cumulative_window(
        Window.partitionBy(key, "_block").orderBy(order_by)
    )

    row_index = col("_index")
    index_in_block = row_index % block_length
    decay_factor = F.pow(lit(decay), index_in_block)
    weight = when(row_index == 0, 1.0).otherwise(1 - decay)
    block_result = when(index_in_block == block_length - 1, col("_within"))
    # Including `_block` leaves the series order unchanged and lets this window share a sort with the block window.
    previous_block_result = last(block_result, True).over(
        before(Window.partitionBy(key).orderBy("_block", order_by))
    )
    return (
        df.withColumn("_index", row_number().over(series_window) - 1)
        .withColumn("_block", floor(row_index / block_length))
        .withColumn(
            "_within",
            F.sum(weight * value / decay_factor).over(block_window) * decay_factor,
        )
        .withColumn(
            output_col,
            col("_within")
            + coalesce(previous_block_result * decay_factor * decay, lit(0.0)),
        )
        .drop("_index", "_block", "_within")
    )
