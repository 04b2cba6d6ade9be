"""Detect and apply row-level changes between a target table and incoming source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, when, xxhash64

from tickerlake.operators.skew import broadcast_if_small

CHANGE_TYPE = "change_type"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

# Maximum number of key ranges to broadcast. Series that hash to the same bucket share a wider range.
MAX_RANGES = 2**21


def _key_join_conditions(key: Sequence[str]) -> list[Column]:
    return [col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key]


def split_by_key_overlap(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match a key in `other_df` and those that cannot, without shuffling either part.

    The first key column identifies a series (e.g. a ticker) and the last a position (e.g. a date). A row is a
    candidate match if its position falls within the min/max range that `other_df` has for its series.
    """
    bucket = pmod(xxhash64(col(key[0]).cast("string")), lit(MAX_RANGES))
    position = col(key[-1])
    ranges_df = other_df.groupBy(bucket.alias("_slot")).agg(
        F.min(position).alias("_first"), F.max(position).alias("_last")
    )
    is_in_range = (bucket == col("_slot")) & (
        position.isNull() | position.between(col("_first"), col("_last"))
    )
    in_range_df, out_of_range_df = (
        rows.join(broadcast(ranges_df), is_in_range, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return in_range_df, out_of_range_df


def detect_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    *,
    newer_by: Sequence[str] = (),
    delete_missing: bool = False,
) -> DataFrame:
    """Return source rows that are new or differ from the target row with the same key, tagged with a `change_type`.

    Key and value comparisons are null-safe. With `newer_by`, a row is an update only if it is greater in those columns.
    With `delete_missing`, target rows whose key is absent from the source are returned as deleted.
    """
    columns = target_df.columns
    old_df = target_df.withColumn("_present", lit(True)).alias("old")
    new_df = source_df.withColumn("_present", lit(True)).alias("new")
    old_values, new_values = (
        struct(*(f"{side}.{name}" for name in newer_by or columns))
        for side in ("old", "new")
    )
    is_deleted = col("new._present").isNull()
    change_type = (
        when(col("old._present").isNull(), INSERTED)
        .when(is_deleted, DELETED)
        .when(
            new_values > old_values if newer_by else new_values != old_values, UPDATED
        )
    )
    output_cols = (
        when(is_deleted, col(f"old.{name}")).otherwise(col(f"new.{name}")).alias(name)
        for name in columns
    )
    return (
        new_df.join(
            old_df, _key_join_conditions(key), "full" if delete_missing else "left"
        )
        .select(*output_cols, change_type.alias(CHANGE_TYPE))
        .filter(col(CHANGE_TYPE).isNotNull())
    )


def with_changes_applied(
    target_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the materialized inserts, updates and deletes in `changes_df` to the target rows."""
    stale_keys_df = broadcast_if_small(
        changes_df.filter(col(CHANGE_TYPE) != INSERTED).select(*key)
    )
    unchanged_df = target_df.alias("old").join(
        stale_keys_df.alias("new"), _key_join_conditions(key), "left_anti"
    )
    return unchanged_df.unionByName(
        changes_df.filter(col(CHANGE_TYPE) != DELETED).select(*target_df.columns)
    )


def with_change_type(
    rows: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Tag each row of a merged table with its `change_type`. Keys must not be null."""
    in_range_df, out_of_range_df = split_by_key_overlap(rows, changes_df, key)
    tagged_df = in_range_df.join(
        changes_df.select(*key, CHANGE_TYPE), list(key), "left"
    )
    return tagged_df.unionByName(out_of_range_df, allowMissingColumns=True).fillna(
        UNCHANGED, CHANGE_TYPE
    )
