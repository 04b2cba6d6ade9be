"""Data skew handling based on row counts: repartitioning, hot key detection and skew-safe joins."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_LISTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
ROWS_PER_SHARD = 2_000
# Sorting this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 1_000_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, *key: str, multiple_of: int | None = None
) -> DataFrame:
    """Repartition by key based on the approximate `row_count`. Input that fits in one task is returned unchanged.

    Adaptive query execution (AQE) only coalesces shuffle partitions, based on compressed size, so per-task sorts and
    aggregations would grow with the table. The partition count is a multiple of `multiple_of` (default: core count).
    """
    if row_count <= ROWS_PER_TASK:
        return df
    partition_multiple = multiple_of or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        partition_multiple
        * math.ceil(row_count / (ROWS_PER_TASK * partition_multiple)),
        *key,
    )


def is_hot_key(
    df: DataFrame, key: str, max_rows: int, max_hot_keys: int = MAX_LISTED_KEYS
) -> Column:
    """Return a predicate matching keys with more than `max_rows` rows. The key must not be null.

    This costs one scan of the key column and lets the caller use a plain window for all other rows. If there are more
    than `max_hot_keys` hot keys, the predicate matches every row, so all rows take the caller's slower skew-safe path.
    """
    hot_keys_df = df.groupBy(key).count().filter(col("count") > max_rows).select(key)
    # With a sort, the limit runs in a single pass over all partitions instead of scanning them incrementally.
    hot_keys = [
        row[0] for row in hot_keys_df.orderBy(key).limit(max_hot_keys + 1).collect()
    ]
    return col(key).isin(hot_keys) if len(hot_keys) <= max_hot_keys else lit(True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. The input should be narrow and materialized.

    Spark does not know a checkpoint's size, so it would shuffle the large side before switching to a broadcast join.
    """
    return broadcast(df) if df.count() <= max_rows else df


def skew_safe_left_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Left join to a lookup table with one narrow row per key, without shuffling the rows of hot keys.

    Lookup rows for keys with more than `max_rows` rows are broadcast, up to `MAX_LISTED_KEYS` keys. Any key beyond that
    limit has too small a share of the rows to matter. The key must not be null, and `skewed_df` is read three times.
    """
    hot_keys_df = (
        skewed_df.groupBy(key)
        .count()
        .filter(col("count") > max_rows)
        .orderBy(desc("count"), key)
    )
    is_hot = col(key).isin(
        [row[0] for row in hot_keys_df.limit(MAX_LISTED_KEYS).collect()]
    )
    hot_joined_df = skewed_df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), key, "left"
    )
    return (
        skewed_df.filter(~is_hot)
        .join(lookup_df, key, "left")
        .unionByName(hot_joined_df)
    )


def salted_join(
    skewed_df: DataFrame,
    other: DataFrame,
    key: str,
    salt_cols: list[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner join with salting to spread the hot keys of `skewed_df` across multiple tasks.

    AQE splits skewed partitions by input size, so it misses keys whose few narrow rows each match a long series.
    Rows with hot keys are salted by hashing `salt_cols`, and only their matching rows in `other` are replicated.
    `skewed_df` is read more than once, so it should be cheap to compute.
    """
    is_hot = is_hot_key(skewed_df, key, rows_per_shard)
    hot_rows_df = skewed_df.filter(is_hot)
    shard_counts_df = hot_rows_df.groupBy(key).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    salted_df = hot_rows_df.join(shard_counts_df, key).withColumn(
        "_shard", pmod(xxhash64(*salt_cols), "_shards")
    )
    shard_ids = explode(sequence(lit(0), col("_shards") - 1))
    replicated_df = (
        other.filter(is_hot).join(shard_counts_df, key).withColumn("_shard", shard_ids)
    )
    # An explicit partition count prevents AQE from coalescing the small shards back into one task.
    repartitioned_df = replicated_df.repartition(
        other.sparkSession.sparkContext.defaultParallelism, key, "_shard"
    )
    hot_joined_df = salted_df.join(
        repartitioned_df.hint("merge"), [key, "_shard"]
    ).drop("_shard", "_shards")
    return skewed_df.filter(~is_hot).join(other, key).unionByName(hot_joined_df)
