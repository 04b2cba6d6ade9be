"""Tests comparing the generic operators with brute-force results, mostly on data skewed towards one key."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    first,
    last,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.metrics import counted
from tests.rows import collect_sorted_tuples
from tickerlake.operators import components
from tickerlake.operators.changes import detect_changes, with_changes_applied
from tickerlake.operators.components import connected_components
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.matrices import sum_matrices
from tickerlake.operators.ordering import build_ordered_groups
from tickerlake.operators.ranking import (
    middle_values,
    with_quantile_bucket,
    with_row_number,
)
from tickerlake.operators.skew import is_hot_key, skew_safe_left_join, salted_join
from tickerlake.operators.smoothing import with_exponential_moving_average
from tickerlake.operators.tiles import TILE_KEY, assign_blocks, replicate_to_tiles


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, about two thirds of them in group 0, with long runs of null values."""
    step = col("id")
    group = when(step % 3 == 0, step % 7).otherwise(0)
    return spark.range(3000, numPartitions=4).select(
        group.alias("group"),
        step.alias("step"),
        when(step % 997 < 5, step).alias("value"),
    )


def test_latest_per_key_returns_whole_rows_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value string")
    assert collect_sorted_tuples(latest_per_key(df, ["key"], ["time", "id"])) == [
        (None, 1, 1, "only"),
        ("a", 2, 2, None),
    ]


def test_sliced_ordering_of_a_large_group_matches_a_single_window(skewed, as_if_large):
    groups = build_ordered_groups(skewed, ["group"], ["step"])
    assert (
        groups.sliced.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )

    window = Window.partitionBy("group").orderBy("step")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window) - 1,
            "group_size": count("*").over(Window.partitionBy("group")),
            "previous": last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next": first("value", True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    result_df = (
        groups.with_position()
        .with_previous({"previous": "value"})
        .with_next({"next": "value"})
        .rows()
    )
    assert collect_sorted_tuples(
        result_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_row_number_orders_by_code_point_with_nulls_first(spark, as_if_large):
    names = [None, "", "B", "B ", "a", "é", "Ｚ", "\U0001d419"]
    df = spark.createDataFrame([(name,) for name in reversed(names)], "name string")
    assert collect_sorted_tuples(
        with_row_number(df, ["name"], "number"), "number", "name"
    ) == list(enumerate(names, 1))


def test_quantile_buckets_spread_the_remainder_evenly(spark, as_if_large):
    buckets_df = with_quantile_bucket(spark.range(7), [], ["id"], 5, "bucket")
    assert [bucket for _, bucket in collect_sorted_tuples(buckets_df)] == [
        1,
        1,
        2,
        3,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    "values", [[4], [1, 9], [1, 1, 9], [1, 1, 5, 9], [1, 2, 2, 2, 9, 9]]
)
def test_histogram_middle_values_average_to_the_median(spark, values):
    histogram_df = spark.createDataFrame(
        [(0, *pair) for pair in Counter(values).items()],
        "key int, value int, count int",
    )
    middle_values_df = histogram_df.select(
        middle_values(["key"], "value", "count").alias("middle")
    )
    assert middle_values_df.agg(avg("middle")).first()[0] == np.median(values)


def test_is_hot_key_matches_all_keys_when_too_many_are_hot_to_list(skewed):
    def count_hot_keys(max_rows: int, max_listed: int) -> int:
        return (
            skewed.filter(is_hot_key(skewed, "group", max_rows, max_listed))
            .select("group")
            .distinct()
            .count()
        )

    assert (
        count_hot_keys(5000, 10),
        count_hot_keys(1000, 10),
        count_hot_keys(1000, 0),
    ) == (0, 1, 7)


def test_salted_join_matches_plain_join_and_splits_the_hot_key(spark, skewed):
    right_df = spark.range(15).select(
        (col("id") % 5).alias("group"), col("id").alias("partner")
    )
    joined_df = salted_join(skewed, right_df, "group", ["step"], rows_per_shard=200)
    assert collect_sorted_tuples(
        joined_df, "group", "step", "partner"
    ) == collect_sorted_tuples(
        skewed.join(right_df, "group"), "group", "step", "partner"
    )
    hot_key_partitions = {
        partition_id
        for group, partition_id in collect_sorted_tuples(
            joined_df.select("group", spark_partition_id())
        )
        if group == 0
    }
    assert len(hot_key_partitions) > 1


@pytest.mark.parametrize("decay", [0.01, 0.5, 0.94])
def test_exponential_moving_average_matches_pandas_on_a_long_series(spark, decay):
    values = pd.Series(np.random.default_rng(1).random(25_000))
    df = spark.createDataFrame(
        pd.DataFrame({"key": 0, "step": values.index, "value": values})
    )
    smoothed_pdf = (
        with_exponential_moving_average(df, col("value"), decay, "key", "step", "mean")
        .orderBy("step")
        .toPandas()
    )
    np.testing.assert_allclose(
        smoothed_pdf["mean"],
        values.ewm(alpha=1 - decay, adjust=False).mean(),
        rtol=1e-11,
    )


def test_each_pair_of_group_members_appears_in_exactly_one_tile(spark):
    members_df = spark.range(41).select(
        least("id", lit(1)).alias("group"), col("id").alias("member")
    )
    tiles = (
        replicate_to_tiles(assign_blocks(members_df, "group", "member", 8))
        .toPandas()
        .groupby(["group", *TILE_KEY])
    )
    pair_counts = Counter()
    for _, tile in tiles:
        pairs = itertools.product(
            tile.member[tile.in_rows], tile.member[tile.in_columns]
        )
        pair_counts.update(
            {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}
        )
    assert pair_counts == Counter(itertools.combinations(range(1, 41), 2))
    assert tiles.size().max() < 40


def test_skew_safe_left_join_does_not_shuffle_hot_key_rows(spark, as_if_large):
    df = spark.range(3_000, numPartitions=4).selectExpr(
        "IF(id < 100, id, id % 2) AS key", "id"
    )
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    with counted(spark, "Exchange", "shuffle records written") as shuffles:
        joined_rows = collect_sorted_tuples(
            skew_safe_left_join(df, lookup_df, "key", max_rows=10)
        )
    assert joined_rows == [
        (key, row_id, None if key % 2 else -key)
        for key, row_id in collect_sorted_tuples(df)
    ]
    assert sum(shuffle.rows for shuffle in shuffles) < 300


@pytest.mark.parametrize("max_children", [components.MAX_CHILDREN, 3])
def test_connected_components_handles_long_chain_and_large_star_graphs(
    spark, as_if_large, configure, monkeypatch, max_children
):
    monkeypatch.setattr(components, "MAX_CHILDREN", max_children)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    nodes = random.Random(3).sample(range(900), 900)
    chain = nodes[:300]
    star = nodes[300:897]
    pair = nodes[897:899]
    self_loop_node = nodes[899]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
        (self_loop_node, self_loop_node),
    ]
    edges_df = spark.createDataFrame(edges, "first int, second int").repartition(8)
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


def test_sum_matrices_sums_all_partitions_and_rejects_oversized_shapes(spark):
    def compute_moments(batch) -> np.ndarray:
        return np.array(
            [[batch.num_rows, batch["id"].to_numpy().sum()], [0, 0]], dtype=float
        )

    assert sum_matrices(
        spark.range(100, numPartitions=7), compute_moments, (2, 2)
    ).tolist() == [[100, 4950], [0, 0]]
    with pytest.raises(ValueError, match="too large"):
        sum_matrices(spark.range(1), compute_moments, (2**13, 2**13))


def test_sum_matrices_processes_wide_rows_in_small_batches(spark):
    def count_rows_by_batch_size(batch):
        is_small = batch.nbytes < 3 * 2**20
        return np.array(
            [
                [
                    batch.num_rows * is_small,
                    batch.num_rows * (not is_small),
                    batch["id"].to_numpy().sum(),
                ]
            ]
        )

    vectors_df = spark.range(2_000, numPartitions=1).withColumn(
        "values", array_repeat(col("id") / 2, 1_000)
    )
    assert sum_matrices(vectors_df, count_rows_by_batch_size, (1, 3)).tolist() == [
        [2_000, 0, sum(range(2_000))]
    ]


def test_change_detection_is_null_safe_and_applying_changes_yields_incoming_rows(spark):
    schema = "key string, value int"
    stored_df = spark.createDataFrame(
        [(None, 1), ("same", None), ("blanked", 1), ("gone", 1)], schema
    )
    incoming_df = spark.createDataFrame(
        [(None, 2), ("same", None), ("blanked", None), ("new", None)], schema
    )
    changes_df = detect_changes(stored_df, incoming_df, ["key"], delete_missing=True)
    expected = [
        (None, "updated"),
        ("blanked", "updated"),
        ("gone", "deleted"),
        ("new", "inserted"),
    ]
    assert collect_sorted_tuples(changes_df, "key", "change_type") == expected
    assert collect_sorted_tuples(
        with_changes_applied(stored_df, changes_df, ["key"])
    ) == collect_sorted_tuples(incoming_df)
