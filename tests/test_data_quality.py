"""Tests for data quality audits, change history and gap filling against hand-computed results."""

from datetime import date, timedelta

from tests.rows import (
    NAN,
    make_bar,
    make_daily_bars,
    make_company,
    make_members_page,
    make_profile,
    make_quote,
    collect_sorted_tuples,
    weekdays,
)
from tickerlake.analytics import queries
from tickerlake.silver.queries import company_history, ticker_dimension

TRADING_DATES = weekdays("2024-01-01", 10)


def test_ticker_dimension_assigns_surrogate_keys_in_code_point_order(spark, tables):
    input_dir = tables(
        stock_bars=make_daily_bars("b", "2024-01-01", [None, 1.0]),
        dividend_payments=[("é", "no date", 1.0), ("b", "2024-01-01", 1.0)],
        company_facts=[make_company("Z", name="Zed")],
    )
    expected = [
        (1, "Z", "Zed", None, None),
        (2, "b", None, TRADING_DATES[0], TRADING_DATES[1]),
        (3, "é", None, None, None),
    ]
    assert collect_sorted_tuples(ticker_dimension(spark, input_dir)) == expected


def test_company_history_adds_version_on_change_but_not_on_missing_value(spark, tables):
    profiles = [
        make_profile(1, "A", "2024-01-01", shortName="Old", sector="X"),
        make_profile(2, "A", "2024-01-02", sector="N/A"),
        make_profile(4, "A", "2024-01-03", shortName="New"),
        make_profile(3, "A", "2024-01-03", shortName="Loses the tie"),
        make_profile(5, "A", "2024-01-04", shortName="Old"),
    ]
    assert collect_sorted_tuples(
        company_history(spark, tables(company_profiles=profiles))
    ) == [
        ("A", 1, "Old", "X", None, TRADING_DATES[0], TRADING_DATES[2], False),
        ("A", 2, "New", "X", None, TRADING_DATES[2], TRADING_DATES[3], False),
        ("A", 3, "Old", "X", None, TRADING_DATES[3], None, True),
    ]


def test_price_jump_is_above_double_or_below_half_of_previous_positive_close(
    spark, tables
):
    bars = make_daily_bars("A", "2024-01-01", [10.0, 20.0, NAN, 0.0, 41.0, 20.5, 10.0])
    rows = [
        *bars,
        bars[0],
        make_bar("B", TRADING_DATES[0], None, open_price=0.0, volume=None),
    ]
    report_df = queries.price_quality_report(spark, tables(stock_bars=rows))
    assert collect_sorted_tuples(report_df) == [
        ("A", 8, 7, 1, 1, 0, 0, 2, TRADING_DATES[6]),
        ("B", 1, 1, 1, 0, 1, 1, 0, None),
    ]


def test_orphan_rows_are_counted_per_source_table(spark, tables):
    input_dir = tables(
        stock_bars=[
            make_bar("WHOLE", TRADING_DATES[0], None),
            *[make_bar("a", TRADING_DATES[0], 1.0)] * 3,
        ],
        dividend_payments=[("D", "no date", 1.0)] * 2,
        company_facts=[make_company("WHOLE"), make_company("A")],
    )
    assert collect_sorted_tuples(queries.orphan_symbols(spark, input_dir)) == [
        ("A", "company_without_prices", 1),
        ("D", "dividends_without_company", 2),
        ("D", "dividends_without_prices", 2),
        ("a", "prices_without_company", 3),
    ]


def test_reverted_price_change_counts_as_two_revisions(spark, tables):
    rows = [
        make_bar("A", TRADING_DATES[0], close, fetched=day)
        for day, close in zip(TRADING_DATES, [5.0, 5.0, NAN, None, 5.0])
    ]
    assert collect_sorted_tuples(
        queries.price_revisions(spark, tables(stock_bars=rows * 2))
    ) == [
        (
            "A",
            TRADING_DATES[0],
            TRADING_DATES[2],
            TRADING_DATES[1],
            10,
            10,
            5,
            None,
            100,
            100,
        ),
        (
            "A",
            TRADING_DATES[0],
            TRADING_DATES[4],
            TRADING_DATES[3],
            10,
            10,
            None,
            5,
            100,
            100,
        ),
    ]


def test_gap_detection_and_forward_fill_use_trading_calendar_between_first_and_last_close(
    spark, tables
):
    halted_bars = [
        make_bar("A", TRADING_DATES[3], 4.0),
        make_bar("A", TRADING_DATES[4], 0.0),
        make_bar("A", TRADING_DATES[6], 7.0),
        make_bar("A", TRADING_DATES[7], None),
    ]
    input_dir = tables(
        stock_bars=halted_bars + make_daily_bars("UNPRICED", "2024-01-01", [None] * 9)
    )
    assert collect_sorted_tuples(queries.missing_price_gaps(spark, input_dir)) == [
        ("A", TRADING_DATES[4], TRADING_DATES[5], 2)
    ]
    assert collect_sorted_tuples(queries.price_forward_fill(spark, input_dir)) == [
        ("A", TRADING_DATES[3], 4, TRADING_DATES[3], False),
        ("A", TRADING_DATES[4], 4, TRADING_DATES[3], True),
        ("A", TRADING_DATES[5], 4, TRADING_DATES[3], True),
        ("A", TRADING_DATES[6], 7, TRADING_DATES[6], False),
    ]


def test_downloads_conflict_when_closes_differ_or_only_one_is_missing(spark, tables):
    closes_by_ticker = {
        "SAME": (1.0, 1.0),
        "OTHER": (1.0, 2.0),
        "GONE": (3.0, NAN),
        "NEVER": (None, NAN),
    }
    downloads = [
        (
            i,
            TRADING_DATES[5 + i],
            TRADING_DATES[0],
            [
                make_quote(ticker, closes[i])
                for ticker, closes in closes_by_ticker.items()
            ],
        )
        for i in (0, 1)
    ]
    conflicts_df = queries.download_conflicts(spark, tables(price_downloads=downloads))
    assert collect_sorted_tuples(conflicts_df) == [
        ("GONE", TRADING_DATES[0], 2, 1, 3, 3, TRADING_DATES[6]),
        ("OTHER", TRADING_DATES[0], 2, 0, 1, 2, TRADING_DATES[6]),
    ]


def test_tsr_restatement_cutoff_is_35_days_after_year_end(spark, tables):
    def make_revised_bars(
        ticker: str, original_close: float | None, revised_at: str
    ) -> list[tuple]:
        return [
            make_bar(ticker, "2023-12-29", original_close, fetched="2023-12-29"),
            make_bar(ticker, "2023-12-29", 5.0, fetched=revised_at),
        ]

    rows = make_revised_bars("ROUTINE", 10.0, "2024-02-04 23:59") + make_revised_bars(
        "LATE", 10.0, "2024-02-05"
    )
    rows += make_revised_bars("UNKNOWN", None, "2024-02-05") + [
        make_bar("UNSEEN", "2023-12-29", None, fetched="2024-02-05")
    ]
    payments = [
        (symbol, "2023-06-01", 1.0)
        for symbol in ("ROUTINE", "LATE", "UNKNOWN", "UNSEEN")
    ]
    assert collect_sorted_tuples(
        queries.tsr_restatements(
            spark, tables(stock_bars=rows, dividend_payments=payments)
        )
    ) == [
        ("LATE", 2023, True, 0.1, 0.2),
        ("UNKNOWN", 2023, True, None, 0.2),
        ("UNSEEN", 2023, False, None, None),
    ]


def test_dividend_quality_report_counts_suspect_payments_including_duplicates(
    spark, tables
):
    payments = [
        *[("A", "2024-01-01", 0.0)] * 3,
        ("A", "2024-02-30", 1.0),
        ("A", "2024-01-06", NAN),
    ]
    input_dir = tables(
        stock_bars=[make_bar("B", TRADING_DATES[0], None)], dividend_payments=payments
    )
    assert collect_sorted_tuples(queries.dividend_quality_report(spark, input_dir)) == [
        ("A", 5, 2, 1, 1, 1, 3)
    ]


def test_missed_dividend_requires_four_intervals_and_gap_over_150_percent_of_typical(
    spark, tables
):
    def date_from_offset(offset: int) -> date:
        return date(2024, 1, 1) + timedelta(offset)

    payment_offsets = {
        "MISSED": [0, 10, 20, 30, 46],
        "SLOW": [0, 10, 20, 30, 45],
        "YOUNG": [0, 10, 20, 90],
    }
    payments = [
        (symbol, str(date_from_offset(offset)), 1.0)
        for symbol, offsets in payment_offsets.items()
        for offset in offsets
    ]
    missed_df = queries.missed_dividends(
        spark,
        tables(
            dividend_payments=[*payments, ("MISSED", str(date_from_offset(40)), 0.0)]
        ),
    )
    assert collect_sorted_tuples(missed_df) == [
        ("MISSED", date_from_offset(30), date_from_offset(46), 16, 10)
    ]


def test_member_counts_as_fetched_once_price_and_profile_are_stored_or_downloaded(
    spark, tables
):
    pages = [
        ("one", 0, ["LEFT"]),
        ("one", 1, ["STORED", "LANDED", "BLANK", "NEW"]),
        ("two", 0, ["NEW"]),
    ]
    input_dir = tables(
        listing_pages=[
            (i, url, TRADING_DATES[date_index], make_members_page(symbols))
            for i, (url, date_index, symbols) in enumerate(pages)
        ],
        stock_bars=[
            make_bar("STORED", TRADING_DATES[0], 1.0),
            make_bar("BLANK", TRADING_DATES[0], NAN),
        ],
        price_downloads=[
            (1, TRADING_DATES[1], TRADING_DATES[0], [make_quote("LANDED", 1.0)])
        ],
        company_facts=[make_company("STORED"), make_company("BLANK")],
        company_profiles=[
            make_profile(1, "LANDED", "2024-01-01"),
            (2, "NEW", TRADING_DATES[0], None),
        ],
    )
    assert collect_sorted_tuples(queries.unfetched_members(spark, input_dir)) == [
        ("BLANK", 1, True, False),
        ("NEW", 2, True, True),
    ]
