"""Tests for incremental merges: affected partitions, idempotency and recovery after an interruption."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, run_reference_sql
from tests.interruptions import list_data_files, find_rewritten_folders, stopped_at
from tests.metrics import counted
from tests.rows import (
    at,
    make_bar,
    make_daily_bars,
    make_company,
    make_payment,
    make_profile,
    collect_sorted_tuples,
)
from tickerlake.errors import IncompleteOutputError
from tickerlake.plans import maintain
from tickerlake.plans.transform import build_silver, store_annual_facts
from tickerlake.settings import DEFAULT_WINDOW
from tickerlake.sources import merge, schemas
from tickerlake.sources.layers import BronzeLayer, SilverLayer
from tickerlake.sources.tables import BUCKETS_CONF_KEY, ParquetTable

STORED = [
    make_bar("A", "2022-06-01", 1.0),
    make_bar("A", "2023-06-01", 2.0),
    make_bar("B", "2023-06-01", 3.0),
]
LANDED = [
    make_bar("A", "2022-06-01", 1.0),
    make_bar("A", "2023-06-01", None),
    make_bar("A", "2024-06-03", 4.0),
]
EXPECTED_MERGED_ROWS = [("A", None), ("A", 1), ("A", 4), ("B", 3)]


def make_df(
    spark, rows: list[tuple], schema: schemas.Schema = schemas.DELIVERIES
) -> DataFrame:
    return spark.createDataFrame(rows, schemas.to_ddl(schema)).coalesce(1)


@pytest.fixture
def silver(spark, tmp_path) -> SilverLayer:
    layer = SilverLayer(spark, tmp_path)
    layer.prices.overwrite(make_df(spark, STORED))
    return layer


def test_merge_rewrites_only_partitions_with_updated_bars(spark, silver):
    files_before = list_data_files(silver.prices.path)
    changes_df = maintain.merge_prices(silver, make_df(spark, LANDED))
    assert collect_sorted_tuples(changes_df, "close_price", "change_type") == [
        (None, "updated"),
        (4, "inserted"),
    ]
    assert (
        collect_sorted_tuples(silver.prices.read(), "ticker", "close_price")
        == EXPECTED_MERGED_ROWS
    )
    files_after = list_data_files(silver.root)
    unchanged_df = spark.read.parquet(*map(str, files_before & files_after))
    assert collect_sorted_tuples(unchanged_df, "ticker", "close_price") == [
        ("A", 1),
        ("B", 3),
    ]

    assert maintain.merge_prices(silver, make_df(spark, LANDED)).isEmpty()
    assert list_data_files(silver.root) == files_after


def test_merge_preserves_original_bucket_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONF_KEY, "3")
    SilverLayer(session, tmp_path).prices.overwrite(make_df(session, STORED))
    silver = SilverLayer(spark, tmp_path)
    maintain.merge_prices(silver, make_df(spark, LANDED))
    assert (
        collect_sorted_tuples(silver.prices.read(), "ticker", "close_price")
        == EXPECTED_MERGED_ROWS
    )
    assert {
        file.parent.name.partition("=")[0] for file in list_data_files(tmp_path)
    } == {"bucket_of_3"}


def test_merge_rejects_target_with_incompatible_partition_layout(spark, tmp_path):
    silver = SilverLayer(spark, tmp_path)
    make_df(spark, STORED).write.parquet(silver.prices.path)
    with pytest.raises(ValueError, match="not partitioned"):
        maintain.merge_prices(silver, make_df(spark, LANDED))


@pytest.mark.parametrize("step", ["replace_partitions", "_apply", "append"])
def test_rerun_completes_interrupted_merge(spark, silver, step):
    with stopped_at(ParquetTable, step):
        maintain.merge_prices(silver, make_df(spark, LANDED))
    maintain.merge_prices(silver, make_df(spark, LANDED))
    assert (
        collect_sorted_tuples(silver.prices.read(), "ticker", "close_price")
        == EXPECTED_MERGED_ROWS
    )


def test_no_data_loss_when_interrupted_between_partition_drop_and_rewrite(
    spark, silver
):
    with stopped_at(ParquetTable, "_apply"):
        maintain.merge_prices(silver, make_df(spark, LANDED))
    [updated_partition] = silver.prices.partitions_of(make_df(spark, LANDED[1:2]))
    shutil.rmtree(Path(silver.prices.path, updated_partition))
    with pytest.raises(IncompleteOutputError):
        silver.prices.read()
    maintain.merge_prices(silver, make_df(spark, LANDED))
    assert (
        collect_sorted_tuples(silver.prices.read(), "ticker", "close_price")
        == EXPECTED_MERGED_ROWS
    )


def test_synchronise_can_empty_a_partition_and_preserves_out_of_scope_rows(
    spark, silver
):
    source_df = make_df(spark, [make_bar("A", "2023-06-01", 7.0)]).drop("fetched_at")
    merge.synchronise(silver.prices, source_df, lambda df: df.filter("ticker = 'A'"))
    assert collect_sorted_tuples(silver.prices.read(), "ticker", "close_price") == [
        ("A", 7),
        ("B", 3),
    ]


PRICE_HISTORY = [
    *make_daily_bars("A", "2021-12-28", [8.0, 9.0, 7.0, 8.0, 9.0, 10.0]),
    *make_daily_bars("A", "2022-12-29", [10.0, 11.0, 12.0, 10.0]),
    *make_daily_bars("A", "2024-01-02", [13.0]),
    *make_daily_bars("B", "2023-12-27", [5.0, 6.0, 4.0, None]),
]


@pytest.mark.parametrize(
    "landed",
    [
        pytest.param(
            [make_bar("A", "2022-12-30", 20.0)], id="a last close moves the next year"
        ),
        pytest.param(
            make_daily_bars("NEW", "2025-01-02", [1.0, 2.0]),
            id="a new latest year closes the one before",
        ),
        pytest.param(
            [make_bar("A", "2024-01-02", None)],
            id="the latest year loses its only return",
        ),
    ],
)
def test_rerun_of_interrupted_refresh_matches_full_rebuild(
    spark, tables, tmp_path, landed
):
    payments = [
        (symbol, f"{year}-06-01", 1.0)
        for symbol in ("A", "B", "NEW")
        for year in range(2021, 2026)
    ]
    silver = build_silver(
        spark,
        tables(stock_bars=PRICE_HISTORY, dividend_payments=payments),
        str(tmp_path),
    )
    with stopped_at(
        merge, "apply_changes", lambda table, _: table == silver.volatility
    ):
        maintain.refresh_prices(silver, make_df(spark, landed))
    maintain.refresh_prices(silver, make_df(spark, landed))

    newer_bars = [
        make_bar(ticker, day, close, fetched="2026-05-01")
        for ticker, day, _, close, _, _ in landed
    ]
    merged_input_dir = tables(
        stock_bars=PRICE_HISTORY + newer_bars, dividend_payments=payments
    )
    assert_same_rows(
        silver.prices.read(), run_reference_sql("stock_fact", merged_input_dir)
    )
    assert_same_rows(
        silver.tsr.read(), run_reference_sql("annual_tsr", merged_input_dir)
    )
    assert_same_rows(
        silver.volatility.read(),
        run_reference_sql("annual_volatility", merged_input_dir),
    )
    assert_same_rows(
        silver.calendar.read(),
        run_reference_sql("calendar_dimension", merged_input_dir),
    )

    files_after_refresh = list_data_files(tmp_path)
    assert maintain.refresh_prices(silver, make_df(spark, landed)).isEmpty()
    assert list_data_files(tmp_path) == files_after_refresh


def test_refresh_prunes_price_scans_to_affected_buckets_and_years(
    spark, tables, tmp_path
):
    silver = build_silver(spark, tables(stock_bars=PRICE_HISTORY), str(tmp_path))
    with counted(spark, "Scan parquet", "number of output rows") as scans:
        maintain.refresh_prices(
            silver, make_df(spark, [make_bar("A", "2024-01-02", 14.0)])
        )
    assert {scan.rows for scan in scans if "close_price" in scan.operator} == {1}


def test_merge_dividends_replaces_only_days_complete_at_fetch_time(spark, silver):
    payment_dates = {
        "A": ["2023-06-01", "2024-01-15", "2025-06-02", "2026-03-02"],
        "B": ["2026-04-14", "2026-04-15"],
    }
    existing_rows = [
        (symbol, date.fromisoformat(day), 1.0)
        for symbol, days in payment_dates.items()
        for day in days
    ]
    silver.dividends.overwrite(
        make_df(spark, [("A", None, 1.0), *existing_rows], schemas.DIVIDEND_FACT)
    )
    files_before = list_data_files(silver.dividends.path)
    histories = [
        (
            1,
            "A",
            at("2024-01-16 03:00"),
            [
                make_payment("2023-06-01 04:00", 2.0),
                make_payment("2024-03-01 05:00", 9.0),
            ],
        ),
        (2, "A", at("2026-04-14"), None),
        (
            3,
            "B",
            at("2026-04-16 12:00"),
            [
                make_payment("2026-04-15 01:00", 1.0),
                make_payment("2026-04-15 23:00", 1.0),
            ],
        ),
    ]
    maintain.merge_dividends(
        silver, make_df(spark, histories, schemas.DIVIDEND_HISTORIES), DEFAULT_WINDOW
    )
    assert collect_sorted_tuples(silver.dividends.read()) == [
        ("A", None, 1),
        ("A", date(2023, 6, 1), 2),
        *existing_rows[1:],
    ]
    [rewritten_dir] = find_rewritten_folders(silver.dividends.path, files_before)
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(rewritten_dir)), "symbol")
    ) == {("A",)}


def test_refresh_dividends_replaces_payments_and_tsr_for_fetched_symbols(spark, silver):
    existing_rows = [
        ("A", date(2022, 6, 1), 1.0),
        ("A", date(2023, 6, 1), 1.0),
        ("B", date(2023, 6, 1), 1.5),
    ]
    dividends_df = silver.dividends.overwrite(
        make_df(spark, existing_rows, schemas.DIVIDEND_FACT)
    )
    store_annual_facts(silver, silver.prices.read(), dividends_df)
    histories = [
        (1, "A", at("2026-04-01"), []),
        (2, "B", at("2026-04-01"), [make_payment("2023-06-01 12:00", 1.5)] * 2),
    ]
    for _ in range(2):
        maintain.refresh_dividends(
            silver,
            make_df(spark, histories, schemas.DIVIDEND_HISTORIES),
            DEFAULT_WINDOW,
        )
        assert collect_sorted_tuples(silver.dividends.read()) == [
            existing_rows[0],
            existing_rows[2],
            existing_rows[2],
        ]
        assert collect_sorted_tuples(silver.tsr.read(), "ticker", "year", "tsr") == [
            ("A", 2022, 1),
            ("B", 2023, 1),
        ]


def test_merge_companies_does_not_overwrite_existing_values_with_nulls(spark, tmp_path):
    bronze = BronzeLayer(spark, tmp_path)
    existing_rows = [
        make_company("A", "X", "p", name="Old", market_cap=5),
        make_company("B", "Y"),
    ]
    bronze.companies.overwrite(make_df(spark, existing_rows, schemas.COMPANY_FACTS))
    profiles = [
        make_profile(1, "A", "2026-01-01", shortName="New", sector="N/A", industry=""),
        make_profile(2, "C", "2026-01-01"),
    ]
    profiles_df = make_df(spark, profiles, schemas.COMPANY_PROFILES)

    changes_df = maintain.merge_companies(bronze, profiles_df)
    assert collect_sorted_tuples(changes_df, "symbol", "change_type") == [
        ("A", "updated"),
        ("C", "inserted"),
    ]
    assert maintain.merge_companies(bronze, profiles_df).isEmpty()
    assert collect_sorted_tuples(bronze.companies.read()) == [
        make_company("A", "X", "", name="New", market_cap=5),
        existing_rows[1],
        make_company("C"),
    ]


def test_new_sub_sector_keys_continue_from_max_key_even_after_interruption(
    spark, tmp_path
):
    silver = SilverLayer(spark, tmp_path)
    silver.sub_sectors.overwrite(
        make_df(spark, [(100, None), (107, "m")], schemas.SUB_SECTORS)
    )
    profiles = [
        make_profile(i, f"S{i}", "2026-01-01", industry=name)
        for i, name in enumerate("zmaz")
    ]
    profiles_df = make_df(spark, profiles, schemas.COMPANY_PROFILES)

    with stopped_at(ParquetTable, "_apply"):
        maintain.extend_sub_sectors(silver, profiles_df)
    assert maintain.extend_sub_sectors(silver, profiles_df).isEmpty()
    assert collect_sorted_tuples(silver.sub_sectors.read()) == [
        (100, None),
        (107, "m"),
        (108, "a"),
        (109, "z"),
    ]
