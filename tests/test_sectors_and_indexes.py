"""Tests for sector and index metrics, using hand-calculated expected results."""

from datetime import date

import numpy as np

from tests.rows import (
    NAN,
    at,
    make_bar,
    make_daily_bars,
    make_company,
    make_members_page,
    approx_rows,
    collect_sorted_tuples,
    weekdays,
    make_tables_for_yearly_returns,
)
from tickerlake.analytics import queries

TRADING_DATES = weekdays("2024-01-01", 10)


def make_listing_pages(*fetches: tuple) -> list[tuple]:
    """Build listing page rows from (url, fetched_at, symbols) tuples, where symbols is None for a failed fetch."""
    return [
        (
            page_id,
            url,
            at(fetched_at),
            None if symbols is None else make_members_page(symbols),
        )
        for page_id, (url, fetched_at, symbols) in enumerate(fetches)
    ]


def test_rollup_grain_distinguishes_null_names_from_totals(spark, tables):
    companies = [
        make_company("A", "X", "p", market_cap=3),
        make_company("B", "X", "p", market_cap=1),
    ]
    return_tables = make_tables_for_yearly_returns(
        {2023: {"A": 0.1, "B": 0.5, "C": 0.3, "UNKNOWN": 1.1, "BLANK": None}}
    )
    input_dir = tables(
        **return_tables,
        company_facts=[*companies, make_company("C", "X", market_cap=0)]
    )
    columns = "grain sector sub_sector ticker_count mean_tsr median_tsr cap_weighted_tsr".split()
    assert collect_sorted_tuples(
        queries.sector_performance_rollup(spark, input_dir), *columns
    ) == approx_rows(
        ("market", None, None, 4, 0.5, 0.4, 0.2),
        ("sector", None, None, 1, 1.1, 1.1, None),
        ("sector", "X", None, 3, 0.3, 0.3, 0.2),
        ("sub_sector", None, None, 1, 1.1, 1.1, None),
        ("sub_sector", "X", None, 1, 0.3, 0.3, None),
        ("sub_sector", "X", "p", 2, 0.3, 0.3, 0.2),
    )


def test_market_structure_uses_only_positive_market_caps_as_weights(spark, tables):
    companies = [
        make_company("B", "X", "p", market_cap=3, profit=0.1),
        make_company("A", "X", "p", market_cap=3, profit=NAN),
        make_company("C", "X", "p", market_cap=1, profit=0.5),
        make_company("D", "X", None, market_cap=3),
        make_company("E", "X", "q", market_cap=0, profit=0.9),
    ]
    assert collect_sorted_tuples(
        queries.sector_market_structure(spark, tables(company_facts=companies))
    ) == approx_rows(
        ("X", None, 1, 3, 0.3, None, "D"),
        ("X", "p", 3, 7, 0.7, 0.2, "A"),
        ("X", "q", 1, None, None, None, None),
    )


def test_weeks_span_year_end_and_weekly_change_requires_consecutive_weeks(
    spark, tables
):
    closes_by_date = {
        "2024-12-30": 1.0,
        "2025-01-05": 2.0,
        "2025-01-06": 6.0,
        "2025-01-20": 1.0,
    }
    bars = [make_bar("A", day, close) for day, close in closes_by_date.items()]
    bars += [
        make_bar("UNKNOWN", "2025-01-02", 1.0),
        make_bar("A", "2025-01-13", 1.0, volume=0),
    ]
    weekly_turnover = queries.sector_weekly_turnover(
        spark, tables(stock_bars=bars, company_facts=[make_company("A", "X")])
    )
    assert collect_sorted_tuples(
        weekly_turnover,
        "sector",
        "week_start",
        "traded_value",
        "ticker_count",
        "market_share",
        "weekly_change",
    ) == [
        (None, date(2024, 12, 30), 100, 1, 0.25, None),
        ("X", date(2024, 12, 30), 300, 1, 0.75, None),
        ("X", date(2025, 1, 6), 600, 1, 1, 1),
        ("X", date(2025, 1, 20), 100, 1, 1, None),
    ]


def test_sector_index_compounds_mean_return_across_price_gaps(spark, tables):
    closes_by_ticker = {
        "A": [1.0, 2.0, 1.0],
        "B": [4.0, None, 8.0],
        "UNKNOWN": [1.0, 9.0, 1.0],
    }
    input_dir = tables(
        stock_bars=[
            row
            for ticker, closes in closes_by_ticker.items()
            for row in make_daily_bars(ticker, "2024-01-01", closes)
        ],
        company_facts=[make_company("A", "X"), make_company("B", "X")],
    )
    assert collect_sorted_tuples(queries.sector_index_levels(spark, input_dir)) == [
        ("X", TRADING_DATES[1], 1, 1, 200),
        ("X", TRADING_DATES[2], 2, 0.25, 250),
    ]


def test_backtest_reinvests_dividends_stays_flat_without_holdings_and_buys_at_last_known_value(
    spark, tables
):
    price_history = {
        "A": {
            "2021-06-01": 10.0,
            "2022-03-01": 20.0,
            "2022-09-01": 30.0,
            "2022-12-30": None,
        },
        "B": {
            "2021-06-01": 10.0,
            "2022-09-01": 5.0,
            "2023-06-01": -10.0,
            "2024-06-03": 15.0,
        },
        "C": {"2021-06-01": 10.0, "2022-03-01": 99.0},
        "NEVER-PRICED": {"2021-06-01": -1.0},
    }
    dividends = [(ticker, "2021-06-01", 1.0) for ticker in "ABC"]
    dividends += [
        ("NEVER-PRICED", "2021-06-01", -5.0),
        ("A", "2022-08-01", 15.0),
        ("B", "2023-06-01", 0.0),
    ]
    input_dir = tables(
        stock_bars=[
            make_bar(ticker, day, close)
            for ticker, closes in price_history.items()
            for day, close in closes.items()
        ],
        dividend_payments=dividends,
        company_facts=[make_company(ticker, "X") for ticker in price_history],
    )
    assert collect_sorted_tuples(
        queries.tsr_portfolio_backtest(spark, input_dir, count=2, investment=100)
    ) == approx_rows(
        ("X", at("2022-03-01"), 2, 50 * 2 + 50.0),
        ("X", at("2022-09-01"), 2, 50 * 4.5 + 50 * 0.5),
        ("X", at("2022-12-30"), 2, 250.0),
        ("X", at("2023-06-01"), 0, 250.0),
        ("X", at("2024-06-03"), 1, 750.0),
    )


def test_failed_and_empty_pages_do_not_remove_members(spark, tables):
    snapshots = [(0, "AB"), (1, None), (2, ""), (3, "Z"), (3, "A"), (4, "AB")]
    input_dir = tables(
        listing_pages=make_listing_pages(
            *(("one", TRADING_DATES[day], symbols) for day, symbols in snapshots)
        )
    )
    changes = queries.index_membership_changes(spark, input_dir)
    assert collect_sorted_tuples(changes) == [
        ("one", TRADING_DATES[3], "B", "removed", TRADING_DATES[0]),
        ("one", TRADING_DATES[4], "B", "added", TRADING_DATES[3]),
    ]


def test_membership_snapshot_takes_effect_the_day_after_fetch(spark, tables):
    snapshots = [
        (TRADING_DATES[1], "ABC"),
        ("2024-01-03 09:00", "B"),
        ("2024-01-03 23:59", "A"),
        (TRADING_DATES[4], "BA"),
        (TRADING_DATES[6], "B"),
    ]
    input_dir = tables(
        listing_pages=make_listing_pages(
            *(("one", fetched_at, symbols) for fetched_at, symbols in snapshots)
        ),
        stock_bars=make_daily_bars("A", "2024-01-01", [1.0] * 9)
        + make_daily_bars("B", "2024-01-01", [2.0**day for day in range(9)]),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(queries.index_member_returns(spark, input_dir))
    ] == [
        (TRADING_DATES[2], 3, 2, 0.5),
        (TRADING_DATES[3], 1, 1, 0),
        (TRADING_DATES[4], 1, 1, 0),
        (TRADING_DATES[5], 2, 2, 0.5),
        (TRADING_DATES[6], 2, 2, 0.5),
        (TRADING_DATES[7], 1, 1, 1),
        (TRADING_DATES[8], 1, 1, 1),
    ]


def test_sector_weights_use_current_index_members(spark, tables):
    profiles = {"A": ("X", 1), "B": ("X", 0), "C": ("Y", 3), "D": ("Y", 99)}
    input_dir = tables(
        listing_pages=make_listing_pages(
            ("one", TRADING_DATES[0], "D"), ("one", TRADING_DATES[1], "ABCU")
        ),
        company_facts=[
            make_company(ticker, sector, market_cap=cap)
            for ticker, (sector, cap) in profiles.items()
        ],
    )
    expected = [
        ("one", None, 1, None, None),
        ("one", "X", 2, 1, 0.25),
        ("one", "Y", 1, 3, 0.75),
    ]
    assert (
        collect_sorted_tuples(queries.index_sector_weights(spark, input_dir))
        == expected
    )


def test_pairs_require_shared_index_and_60_common_days_and_groups_span_indexes(
    spark, tables
):
    returns_a = np.tile([0.01, -0.01], 30)
    returns_c = np.tile([0.01, 0.01, -0.01, -0.01], 15)
    returns = {
        "A": returns_a,
        "B": returns_a + returns_c,
        "C": returns_c,
        "F": np.zeros(60),
        "S": returns_a[:59],
    }
    closes_by_ticker = {
        ticker: np.exp(np.cumsum([0, *log_returns]))
        for ticker, log_returns in returns.items()
    }
    input_dir = tables(
        listing_pages=make_listing_pages(
            ("one", TRADING_DATES[0], "ABS"),
            ("two", TRADING_DATES[0], "BC"),
            ("three", TRADING_DATES[0], "ABF"),
        ),
        stock_bars=[
            row
            for ticker, closes in closes_by_ticker.items()
            for row in make_daily_bars(ticker, "2024-01-01", closes)
        ],
    )
    assert collect_sorted_tuples(
        queries.index_pair_correlations(spark, input_dir)
    ) == approx_rows(
        ("A", "B", 60, 0.5**0.5),
        ("A", "F", 60, None),
        ("B", "C", 60, 0.5**0.5),
        ("B", "F", 60, None),
    )
    assert collect_sorted_tuples(queries.comovement_groups(spark, input_dir)) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
    ]
    assert (
        collect_sorted_tuples(
            queries.comovement_groups(spark, input_dir, threshold=0.71)
        )
        == []
    )
