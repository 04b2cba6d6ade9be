"""Tests for the five standard reports against hand-calculated results."""

import pytest

from tests.rows import NAN, make_bar, make_company
from tickerlake.gold import queries, reports


@pytest.fixture
def annual_tsr(spark):
    rows = [
        ("A", 2020, 0.1),
        ("A", 2022, 0.3),
        ("B", 2020, 0.3),
        ("B", 2021, 0.5),
        ("C", 2020, 0.0),
        ("C", 2021, None),
        ("C", 2022, 0.9),
    ]
    return spark.createDataFrame(rows, "ticker string, year int, tsr double")


def collect_ranked_ticker_years(report: reports.Report) -> list[tuple[str, int]]:
    return [(row.ticker, row.year) for row in report.sorted().collect()]


def test_best_tsr_breaks_ties_by_ticker(annual_tsr):
    assert collect_ranked_ticker_years(reports.best_tsr(annual_tsr, 3)) == [
        ("C", 2022),
        ("B", 2021),
        ("A", 2022),
    ]


def test_worst_tsr_sorts_nulls_first(annual_tsr):
    assert collect_ranked_ticker_years(reports.worst_tsr(annual_tsr, 2)) == [
        ("C", 2021),
        ("C", 2020),
    ]


def test_tsr_change_spans_missing_years_and_ignores_floating_point_error_in_ties(
    annual_tsr,
):
    assert 0.3 - 0.1 < 0.5 - 0.3
    assert collect_ranked_ticker_years(reports.best_tsr_change(annual_tsr)) == [
        ("A", 2022),
        ("B", 2021),
        ("C", 2021),
    ]


def test_weekly_trend_aggregates_across_years_and_keeps_fractional_volume(
    spark, tables
):
    bars = [
        make_bar("A", "2021-01-01", 1.0, volume=1),
        make_bar("B", "2023-01-07", 2.0, volume=2),
        make_bar("A", "2021-01-03", None, volume=None),
        make_bar("A", "2000-12-31", -4.0, volume=0),
    ]
    weekly_df = queries.weekly_trend(spark, tables(stock_bars=bars))
    assert weekly_df.collect() == [(1, 1.5, 1.5), (2, None, None), (54, -4, 0)]


def test_dividend_share_groups_unknown_symbols_with_null_sectors(spark, tables):
    payments = [
        ("A", "no date", 1.0),
        ("A", "2024-01-02", NAN),
        ("B", "2024-01-02", 1.5),
        ("C", "2024-01-02", 0.5),
    ]
    input_dir = tables(
        dividend_payments=payments,
        company_facts=[
            make_company("A", "X"),
            make_company("B"),
            make_company("D", "Y"),
        ],
    )
    assert queries.sector_dividend_share(spark, input_dir).collect() == [
        ("X", 1, 33.33),
        (None, 1, 66.67),
    ]
