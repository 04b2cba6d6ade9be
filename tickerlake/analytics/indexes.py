"""Index membership history, derived from listing page snapshots with columns `url`, `fetched_at` and `members`."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tickerlake.functions.dates import as_date
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.ordering import build_ordered_groups
from tickerlake.operators.skew import salted_join
from tickerlake.silver.prices import compute_simple_returns
from tickerlake.sources.workspace import materialize

ADDED, REMOVED = "added", "removed"
INDEXES_PER_TASK = 1_000

_IN, _OUT = "+", "-"


def _explode_membership_diff(before: Column, after: Column) -> Column:
    """Explode the symmetric difference of two member arrays into `symbol` and `change_type` rows."""

    def tag_difference(left: Column, right: Column, change_type: str) -> Column:
        return transform(
            array_except(left, right),
            lambda symbol: struct(
                symbol.alias("symbol"), lit(change_type).alias("change_type")
            ),
        )

    return inline(
        concat(
            tag_difference(after, before, ADDED), tag_difference(before, after, REMOVED)
        )
    )


def get_current_members(snapshots: DataFrame) -> DataFrame:
    """Return one (`url`, `ticker`) row per member of each index's latest snapshot."""
    return latest_per_key(snapshots, ["url"], ["fetched_at"]).select(
        "url", explode("members").alias("ticker")
    )


def get_distinct_current_members(snapshots: DataFrame) -> DataFrame:
    """Return current members, deduplicating indexes with identical members, for work that depends only on membership."""
    latest_snapshots = latest_per_key(snapshots, ["url"], ["fetched_at"]).withColumn(
        "members", sort_array("members")
    )
    return latest_per_key(latest_snapshots, ["members"], ["url"]).select(
        "url", explode("members").alias("ticker")
    )


def find_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Find symbols added or removed between consecutive snapshots. Handles any number of snapshots per index."""
    snapshot_pairs = build_ordered_groups(
        snapshots, ["url"], ["fetched_at"]
    ).with_previous(
        {"previous_fetched_at": "fetched_at", "previous_members": "members"}
    )
    changes = _explode_membership_diff(col("previous_members"), col("members"))
    return snapshot_pairs.rows().select(
        "url", "fetched_at", changes, "previous_fetched_at"
    )


def compute_member_returns(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each index's daily mean member return, using point-in-time membership as of the start of the day.

    Only a day's last snapshot takes effect, so an index has at most one per calendar day. A ticker's returns are
    joined to each of its indexes once, regardless of the snapshot count, and member counts are forward-filled with a
    window. Intermediate steps identify an index by a numeric surrogate key, which is much narrower than its URL.
    """
    dated_snapshots = snapshots.withColumn("day", date_add(as_date("fetched_at"), 1))
    snapshot_window = Window.partitionBy("url").orderBy("day")
    daily_snapshots = materialize(
        latest_per_key(dated_snapshots, ["url", "day"], ["fetched_at"])
        .withColumn("before", coalesce(lag("members").over(snapshot_window), array()))
        .withColumn("number", monotonically_increasing_id())
        .withColumn("index", first("number").over(snapshot_window))
    )
    index_count = daily_snapshots.filter(col("number") == col("index")).count()

    mask_position = least(datediff("day", "since") + 1, length("roll"))
    is_member = (col("day") >= col("since")) & (
        substring("roll", mask_position, 1) == lit(_IN.encode())
    )
    returns = compute_simple_returns(bars).select(
        "ticker", as_date("trade_date").alias("day"), "gain"
    )
    member_returns = salted_join(
        materialize(_build_membership_masks(daily_snapshots)),
        returns,
        "ticker",
        ["index"],
    ).filter(is_member)
    index_returns = (
        _repartition_if_large(member_returns, index_count, "index", "day")
        .groupBy("index", "day")
        .agg(count("*").alias("priced_count"), avg("gain").alias("mean_gain"))
    )
    member_counts = daily_snapshots.select(
        "index", "url", "day", size("members").cast("bigint").alias("member_count")
    )
    forward_fill_window = Window.partitionBy("index").orderBy("day")
    trade_date = col("day").cast("timestamp_ntz").alias("trade_date")
    return (
        _repartition_if_large(
            index_returns.unionByName(member_counts, allowMissingColumns=True),
            index_count,
            "index",
        )
        .withColumns(
            {
                name: last(name, True).over(forward_fill_window)
                for name in ("url", "member_count")
            }
        )
        .dropna(subset="priced_count")
        .select("url", trade_date, "member_count", "priced_count", "mean_gain")
    )


def _repartition_if_large(rows: DataFrame, index_count: int, *key: str) -> DataFrame:
    """Repartition by `key` if there are too many indexes for one task to hold all of their daily rows.

    With few indexes, map-side aggregation keeps the shuffle small. With many, a task's tickers rarely share an
    index, so the task would hold an aggregation buffer in memory for nearly every row.
    """
    if index_count <= INDEXES_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(index_count / INDEXES_PER_TASK)), *key
    )


def _build_membership_masks(daily_snapshots: DataFrame) -> DataFrame:
    """Build a mask per index and ticker with one byte per day `since` it first joined. The last byte carries forward."""
    next_change = lead("day").over(Window.partitionBy("index", "symbol").orderBy("day"))
    membership_flag = when(col("change_type") == ADDED, _IN).otherwise(_OUT)
    changes = daily_snapshots.select(
        "index", "day", _explode_membership_diff(col("before"), col("members"))
    )
    intervals = changes.withColumn(
        "marks", repeat(membership_flag, coalesce(datediff(next_change, "day"), lit(1)))
    )
    mask = array_join(
        sort_array(collect_list(struct("day", "marks")))["marks"], ""
    ).cast("binary")
    masks = intervals.groupBy("index", "symbol").agg(
        F.min("day").alias("since"), mask.alias("roll")
    )
    return masks.withColumnRenamed("symbol", "ticker")
