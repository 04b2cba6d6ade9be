"""Top-N rankings, quantile buckets, surrogate keys and medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tickerlake.operators.ordering import build_ordered_groups


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their one-based rank in `place`.

    For a `limit` below 1,000, Spark also applies the limit before the shuffle, so a group's task receives only the
    top rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_quantile_bucket(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    bucket_count: int,
    output_col: str,
) -> DataFrame:
    """Add the quantile bucket `floor(bucket_count * position / group_size) + 1`, where `position` is zero-based."""
    ranked_df = (
        build_ordered_groups(df, group, order_by)
        .with_position("_position", "_size")
        .rows()
    )
    bucket = expr(f"{bucket_count:d} * _position div _size + 1").cast("int")
    return ranked_df.withColumn(output_col, bucket).drop("_position", "_size")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Number distinct rows consecutively from 1 across partitions, sorting nulls first and strings by code point."""
    ranked_df = (
        build_ordered_groups(df, group, order_by)
        .with_position(output_col, "_size")
        .rows()
    )
    return ranked_df.withColumn(output_col, col(output_col) + 1).drop("_size")


def middle_values(group: Sequence[str], value_col: str, frequency_col: str) -> Column:
    """Return the value if it is a middle value of its group, else null. Expects one row per group and distinct value.

    A group has one or two middle values, and their mean is its exact median.
    """
    group_window = Window.partitionBy(*group)
    cumulative_count = F.sum(frequency_col).over(group_window.orderBy(value_col))
    total_count = F.sum(frequency_col).over(group_window)
    return when(
        (2 * cumulative_count >= total_count)
        & (2 * (cumulative_count - col(frequency_col)) <= total_count),
        col(value_col),
    )
