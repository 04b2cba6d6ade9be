"""Tests for silver fact and dimension tables, using hand-calculated expected results."""

import math
import statistics
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_reference_sql
from tests.metrics import counted
from tests.rows import (
    NAN,
    at,
    make_bar,
    make_daily_bars,
    make_company,
    collect_sorted_tuples,
)
from tickerlake.plans.transform import build_silver
from tickerlake.silver import prices, queries, yearly
from tickerlake.sources import schemas
from tickerlake.sources.inputs import STOCK_BARS
from tickerlake.sources.layers import SilverLayer


def test_deduplication_keeps_latest_delivery_and_stores_the_rest_as_unused(
    spark, tables, tmp_path
):
    original = make_bar("A", "2024-05-02", 5.0)
    null_correction = make_bar(
        "A", "2024-05-02", NAN, volume=None, fetched="2026-04-02"
    )
    duplicate = make_bar("a", "2024-05-02", -1.0)
    fact = queries.stock_fact(
        spark,
        tables(stock_bars=[null_correction, duplicate, original, duplicate]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(fact, "ticker", "close_price", "volume") == [
        ("A", None, None),
        ("a", -1, 100),
    ]
    assert collect_sorted_tuples(
        SilverLayer(spark, tmp_path).unused_deliveries.read()
    ) == [(*original, 1), (*duplicate, 1)]


@pytest.mark.parametrize(
    "max_rows", [0, 1000], ids=["all tickers", "only the benchmark"]
)
def test_skew_handling_produces_same_bars_and_accounts_for_every_row(
    spark, odd_tables, max_rows
):
    deliveries = STOCK_BARS.read(spark, odd_tables)
    split = prices.split_skewed_deliveries(deliveries, max_rows)
    assert not split.often_fetched.isEmpty()
    assert_same_rows(split.bars(), run_reference_sql("stock_fact", odd_tables))

    with split.sorted_out() as (bars, unused), prices.split_skewed_deliveries(
        deliveries
    ).sorted_out() as (_, expected):
        assert_same_rows(
            prices.with_finite_prices(unused), prices.with_finite_prices(expected)
        )
        row_counts = Counter(collect_sorted_tuples(bars))
        for *values, count in collect_sorted_tuples(
            prices.with_finite_prices(unused), *schemas.BARS, "row_count"
        ):
            row_counts[tuple(values)] += count
    assert row_counts == Counter(
        collect_sorted_tuples(prices.with_finite_prices(deliveries), *schemas.BARS)
    )


@pytest.mark.parametrize("max_rows", [0, prices.MAX_DELIVERIES_PER_WINDOW])
def test_superseded_deliveries_keep_their_fetch_timestamps(spark, tables, max_rows):
    first, second, third = (
        make_bar("A", "2024-01-01", 5.0, fetched=f"2024-01-0{day}") for day in (1, 2, 3)
    )
    deliveries = STOCK_BARS.read(
        spark, tables(stock_bars=[first, first, second, third])
    )
    with prices.split_skewed_deliveries(deliveries, max_rows).sorted_out() as (
        _,
        unused,
    ):
        assert collect_sorted_tuples(unused) == [(*first, 2), (*second, 1)]


@pytest.mark.parametrize("job", [queries.stock_fact, build_silver])
def test_prices_are_shuffled_once(spark, sample_tables, tmp_path, job):
    delivery_count = STOCK_BARS.read(spark, sample_tables).count()
    with counted(spark, "Exchange", "shuffle records written") as shuffles:
        job(spark, sample_tables, str(tmp_path))
    assert [
        shuffle.rows for shuffle in shuffles if shuffle.rows > delivery_count / 2
    ] == [delivery_count]


def test_bronze_view_includes_all_deliveries(spark, tables, tmp_path):
    deliveries = [
        make_bar("A", "2024-01-01", 1.0),
        make_bar("A", "2024-01-01", 2.0, fetched="2026-04-02"),
    ]
    build_silver(spark, tables(stock_bars=deliveries), str(tmp_path))
    assert collect_sorted_tuples(spark.table("stock_data_table")) == deliveries
    assert collect_sorted_tuples(spark.table("stock_data_fact"), "close_price") == [
        (2,)
    ]


def test_invalid_close_drops_current_and_next_return(spark, tables):
    bars = make_daily_bars(
        "A", "2024-01-01", [10.0, NAN, 11.0, 22.0, 0.0, 5.0, -5.0, -15.0]
    )
    returns = queries.daily_log_returns(spark, tables(stock_bars=bars))
    assert dict(
        collect_sorted_tuples(returns, "close_price", "log_return")
    ) == pytest.approx({22: math.log(2), -15: math.log(3)})


def test_volatility_includes_cross_year_returns_and_excludes_latest_year_with_returns(
    spark, tables
):
    bars = [
        *make_daily_bars("A", "2022-12-29", [8.0, 10.0, 20.0, 10.0]),
        *make_daily_bars("B", "2024-03-04", [1.0, 2.0]),
        make_bar("NO-RETURN", "2025-01-02", 1.0),
    ]
    expected_volatility = statistics.stdev([math.log(2), math.log(0.5)]) * math.sqrt(12)
    fact = queries.annual_volatility(
        spark, tables(stock_bars=bars), periods_per_year=12
    )
    assert collect_sorted_tuples(fact) == [
        ("A", 2022, None),
        ("A", 2023, pytest.approx(expected_volatility)),
    ]


def test_volatility_is_invariant_to_price_scale(spark, odd_tables):
    bars = prices.read_bars(spark, odd_tables)
    unscaled, scaled = (
        yearly.yearly_summary(
            bars.withColumn("close_price", col("close_price") * factor)
        )
        for factor in (1, 370.5)
    )
    assert_same_rows(
        unscaled.select("ticker", "year", "volatility"),
        scaled.select("ticker", "year", "volatility"),
    )


def test_daily_fetches_are_preaggregated_to_endpoints_before_shuffle(spark, tables):
    daily_bars = [
        make_bar(
            "A", f"2024-01-{day:02}", float(day), fetched=f"2024-01-{day:02} 22:00"
        )
        for day in range(1, 31)
    ]
    restated_bars = [
        make_bar("A", "2024-01-01", 0.5, fetched="2024-01-01 22:00:00.000001"),
        make_bar("A", "2024-01-02", 77.0, fetched="9999-12-31"),
        make_bar("A", "2024-01-29", 88.0, fetched="9999-12-31"),
        make_bar("A", "2024-01-30", 99.0, fetched="2024-01-30 21:59:59.999999"),
    ]
    input_dir = tables(stock_bars=daily_bars + restated_bars)
    with counted(spark, "Exchange", "shuffle records written") as shuffles:
        assert collect_sorted_tuples(
            queries.yearly_price_endpoints(spark, input_dir)
        ) == [("A", 2024, 0.5, 30)]
    assert [shuffle.rows for shuffle in shuffles] == [1]


def test_tsr_requires_dividend_and_is_null_without_valid_first_close(spark, tables):
    bars = [
        *make_daily_bars("A", "2024-01-01", [30.0, 99.0, 33.0]),
        *make_daily_bars("BLANK", "2024-01-01", [None, 10.0]),
        *make_daily_bars("ZERO", "2024-01-01", [0.0, 10.0]),
        *make_daily_bars("UNPAID", "2024-01-01", [1.0, 2.0]),
    ]
    dividends = [
        (symbol, "2024-06-03", 0.5)
        for symbol in ("A", "A", "BLANK", "ZERO", "UNLISTED")
    ]
    ignored_dividends = [
        ("A", "2024-6-3", 9.0),
        ("A", "2023-06-03", 9.0),
        ("UNPAID", "2024-06-03", NAN),
    ]
    fact = queries.annual_tsr(
        spark,
        tables(stock_bars=bars, dividend_payments=dividends + ignored_dividends),
        investment=1000,
    )
    assert collect_sorted_tuples(fact) == [
        ("A", 2024, 30, 33, 1, 0.133, 1133.33),
        ("BLANK", 2024, None, 10, 0.5, None, None),
        ("ZERO", 2024, 0, 10, 0.5, None, None),
    ]


def test_null_sector_has_surrogate_key_in_bridge_but_not_in_company_dimension(
    spark, tables
):
    companies = [
        make_company("A", "Y", "p"),
        make_company("B", "X", "p"),
        make_company("C"),
        make_company("D", "X", "p"),
    ]
    input_dir = tables(company_facts=companies)
    assert collect_sorted_tuples(queries.sector_dimension(spark, input_dir)) == [
        (1, None),
        (2, "X"),
        (3, "Y"),
    ]
    assert collect_sorted_tuples(
        queries.sub_sector_dimension(spark, input_dir, offset=9)
    ) == [(10, None), (11, "p")]
    assert collect_sorted_tuples(queries.sector_bridge(spark, input_dir)) == [
        (1, 100),
        (2, 101),
        (3, 101),
    ]
    keys = collect_sorted_tuples(
        queries.company_dimension(spark, input_dir),
        "symbol",
        "sector_id",
        "sub_sector_id",
    )
    assert keys == [("A", 3, 101), ("B", 2, 101), ("C", None, None), ("D", 2, 101)]


def test_calendar_dimension_uses_iso_weeks_and_calendar_years(spark, tables):
    bars = [
        make_bar("A", "2023-01-01", None),
        make_bar("A", "2024-12-30", 1.0),
        make_bar("B", "2024-12-30", 1.0),
    ]
    assert queries.calendar_dimension(
        spark, tables(stock_bars=bars[::-1])
    ).collect() == [
        (at("2023-01-01"), "2023-01-01", 2023, 1, 1, 1, 1, 52, "Yes", 1),
        (at("2024-12-30"), "2024-12-30", 2024, 12, 30, 4, 2, 1, "No", 365),
    ]


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_input_column_names_are_case_insensitive(
    spark, configure, odd_tables, tmp_path, case_sensitive
):
    configure({"spark.sql.caseSensitive": case_sensitive})
    deliveries = STOCK_BARS.read(spark, odd_tables)
    deliveries.toDF(*map(str.upper, deliveries.columns)).write.parquet(
        f"{tmp_path}/stock_bars.parquet"
    )
    assert_same_rows(
        prices.read_bars(spark, str(tmp_path)),
        run_reference_sql("stock_fact", odd_tables),
    )


def test_external_bronze_exports_are_transformed_and_registered_as_views(
    spark, tmp_path
):
    exports = {
        "stock_data": {
            "Date": pd.to_datetime(["2023-12-28", "2023-12-29", "2024-01-02"]),
            "Open": 1.0,
            "CLOSE": [10.0, 20.0, 20.0],
            "Volume": [5.0, NAN, 7.0],
            "Ticker": "A",
        },
        "dividend_data": {
            "Symbol": ["A"],
            "Dividend Date": "2023-06-01",
            "Dividend Amount": 1.0,
        },
        "final_company_data": {
            "Symbol": ["A"],
            "Name": "A Inc.",
            "Sector": "X",
            "Industry": "p",
            "Market_Cap": 5e9,
        },
    }
    for table_name, columns in exports.items():
        spark.createDataFrame(pd.DataFrame(columns)).write.parquet(
            f"{tmp_path}/bronze/{table_name}"
        )

    silver = build_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    assert collect_sorted_tuples(silver.prices.read(), "volume") == [
        (None,),
        (5,),
        (7,),
    ]
    assert collect_sorted_tuples(silver.dividends.read()) == [
        ("A", date(2023, 6, 1), 1)
    ]
    assert collect_sorted_tuples(silver.tsr.read(), "year", "tsr") == [(2023, 1.1)]
    assert collect_sorted_tuples(silver.companies.read()) == [
        ("A", "A Inc.", 1, 100, 5 * 10**9, None)
    ]
    expected_counts = {
        "log_returns": 3,
        "valid_log_returns": 2,
        "volatility": 2,
        "annual_volatility": 1,
        "Sub_Sector": 1,
    }
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts
