"""Tests for the number of rows a merge shuffles and writes, and for recovery when an optimized merge is interrupted."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.interruptions import list_data_files, stopped_at
from tests.metrics import counted
from tests.rows import (
    at,
    make_bar,
    make_daily_bars,
    make_quote,
    collect_sorted_tuples,
    weekdays,
)
from tickerlake.bronze import prices
from tickerlake.gold import layer
from tickerlake.operators import changes, skew
from tickerlake.plans import maintain
from tickerlake.plans.publish import publish_gold, refresh_gold
from tickerlake.plans.transform import build_silver
from tickerlake.registry import QUERIES
from tickerlake.settings import DEFAULT_WINDOW
from tickerlake.sources import files, schemas
from tickerlake.sources.inputs import PRICE_DOWNLOADS
from tickerlake.sources.layers import SilverLayer

STORED = [
    row for ticker in "AB" for row in make_daily_bars(ticker, "2024-01-01", [1.0] * 100)
]
RESTATED_BAR = make_bar("A", "2024-02-01", 2.0)
EXPECTED_MERGED_ROWS = sorted(
    {row[:2]: row[:5] for row in [*STORED, RESTATED_BAR]}.values()
)


def make_deliveries_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.to_ddl(schemas.DELIVERIES)).coalesce(1)


def count_rows_written(spark):
    return counted(
        spark, "Execute InsertIntoHadoopFsRelationCommand", "number of output rows"
    )


@pytest.fixture
def silver(spark, tmp_path) -> SilverLayer:
    silver_layer = SilverLayer(spark, tmp_path / "silver root")
    silver_layer.prices.overwrite(make_deliveries_df(spark, STORED))
    return silver_layer


def test_merge_shuffles_only_restated_bars_and_writes_other_bars_once(spark, silver):
    new_bars = make_daily_bars("NEW", "2024-01-01", [3.0] * 50)
    with counted(
        spark, "Exchange", "shuffle records written"
    ) as shuffles, count_rows_written(spark) as writes:
        maintain.merge_prices(
            silver, make_deliveries_df(spark, [RESTATED_BAR, *new_bars])
        )
    assert collect_sorted_tuples(silver.prices.read()) == EXPECTED_MERGED_ROWS + [
        row[:5] for row in new_bars
    ]
    assert max(shuffle.rows for shuffle in shuffles) < 10
    assert sorted(write.rows for write in writes) == [1, 50, 100]


@pytest.mark.parametrize(
    ("step", "when"),
    [
        ("move", lambda *_: True),
        ("write_text", lambda _, path, text: path.endswith("pending") and not text),
    ],
    ids=["before the files are moved", "after they are moved"],
)
def test_interrupted_commit_of_staged_files_recovers_without_data_loss_or_duplicates(
    spark, silver, step, when
):
    with stopped_at(files, step, when):
        maintain.merge_prices(silver, make_deliveries_df(spark, [RESTATED_BAR]))
    assert maintain.merge_prices(
        silver, make_deliveries_df(spark, [RESTATED_BAR])
    ).isEmpty()
    assert collect_sorted_tuples(silver.prices.read()) == EXPECTED_MERGED_ROWS


def test_partition_rewrite_compacts_small_files(spark, silver):
    silver.prices.overwrite(make_deliveries_df(spark, STORED).repartition(8))
    maintain.merge_prices(silver, make_deliveries_df(spark, [RESTATED_BAR]))
    [partition] = silver.prices.partitions_of(make_deliveries_df(spark, [RESTATED_BAR]))
    assert len(list_data_files(Path(silver.prices.path, partition))) == 1
    assert collect_sorted_tuples(silver.prices.read()) == EXPECTED_MERGED_ROWS


def test_copying_files_in_groups_writes_each_row_once(spark, silver, monkeypatch):
    monkeypatch.setattr("tickerlake.sources.tables.COPIED_BYTES_PER_TASK", 1)
    silver.prices.overwrite(make_deliveries_df(spark, STORED).repartition(3))
    maintain.merge_prices(silver, make_deliveries_df(spark, [RESTATED_BAR]))
    copied_df = silver.prices.read_files(silver.prices.versions())
    assert copied_df.rdd.getNumPartitions() == len(list_data_files(silver.prices.path))
    assert collect_sorted_tuples(copied_df) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("max_ranges", [1, changes.MAX_RANGES])
def test_split_by_key_overlap_never_misses_a_matching_key(
    spark, monkeypatch, max_ranges
):
    monkeypatch.setattr(changes, "MAX_RANGES", max_ranges)
    keys = [
        (series, step)
        for series in (None, "A", "B", "C")
        for step in (None, 1, 2, 3, 4)
    ]
    matching_keys = [(None, 2), ("A", 1), ("A", 3), ("B", None)]
    df, other_df = (
        spark.createDataFrame(rows, "series string, step int")
        for rows in (keys, matching_keys)
    )
    overlapping_df, disjoint_df = changes.split_by_key_overlap(
        df, other_df, ["series", "step"]
    )
    assert set(collect_sorted_tuples(overlapping_df)) >= set(matching_keys)
    assert ("A", 4) in collect_sorted_tuples(disjoint_df)
    assert collect_sorted_tuples(overlapping_df.union(disjoint_df)) == keys


def test_landing_by_ticker_returns_same_bars_with_each_ticker_in_one_partition(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(prices, "MAX_QUOTES_PER_TICKER", 10)
    fetches = [
        (
            i,
            at("2026-04-01"),
            day,
            [
                make_quote("OFTEN", float(i)),
                make_quote(ticker, 1.0),
                make_quote(ticker, 2.0),
            ],
        )
        for i, ticker in enumerate("ABC")
        for day in weekdays("2024-01-01", 5)
    ]
    downloads_df = PRICE_DOWNLOADS.read(spark, tables(price_downloads=fetches))
    partitioned_df = prices.extract_landed_bars(
        downloads_df, DEFAULT_WINDOW, by_ticker=True
    )
    assert collect_sorted_tuples(partitioned_df) == collect_sorted_tuples(
        prices.extract_landed_bars(downloads_df, DEFAULT_WINDOW)
    )
    assert (
        partitioned_df.selectExpr("ticker", "spark_partition_id()").distinct().count()
        == 4
    )


def test_gold_refresh_writes_only_appended_bars_and_resumes_without_duplicates(
    spark, tables, tmp_path
):
    silver = build_silver(spark, tables(stock_bars=STORED), f"{tmp_path}/silver")
    gold = publish_gold(spark, silver.root, f"{tmp_path}/gold", schema="appended")
    maintain.merge_prices(
        silver, make_deliveries_df(spark, [make_bar("A", "2024-12-02", 5.0)])
    )
    with count_rows_written(spark) as writes:
        refresh_gold(spark, silver.root, gold.root, schema="appended")
    assert [write.rows for write in writes] == [1]

    maintain.merge_prices(
        silver, make_deliveries_df(spark, [make_bar("A", "2024-12-03", 6.0)])
    )
    with stopped_at(
        layer.GoldLayer, "publish", lambda _, table, *args: table == layer.PRICES
    ):
        refresh_gold(spark, silver.root, gold.root, schema="appended")
    refresh_gold(spark, silver.root, gold.root, schema="appended")
    assert collect_sorted_tuples(
        gold.read(layer.PRICES), *schemas.BARS
    ) == collect_sorted_tuples(silver.prices.read())


def test_upsert_shuffles_stored_bars_only_for_the_initial_write(
    spark, tables, as_if_large
):
    fetches = [
        (
            1,
            at("2026-04-01"),
            at("2024-02-01"),
            [make_quote("A", 2.0), make_quote("B", 1.0), make_quote("NEW", 3.0)],
        )
    ]
    with counted(spark, "Exchange", "shuffle records written") as shuffles:
        result_df = QUERIES["price_upsert"](
            spark, tables(stock_bars=STORED, price_downloads=fetches)
        )
        labelled_rows = collect_sorted_tuples(result_df, "change_type", "close_price")
    assert labelled_rows == [("inserted", 3), *[("unchanged", 1)] * 199, ("updated", 2)]
    hash_shuffle_counts = [
        shuffle.rows for shuffle in shuffles if "hashpartitioning" in shuffle.operator
    ]
    assert [count for count in hash_shuffle_counts if count > 10] == [len(STORED)]
