"""Tests for analytics with no SQL reference (checked against brute force) and for large-group code paths."""

import itertools

import numpy as np
import pytest

from tests.brute_force import (
    run_sql_as_pandas,
    read_input_table,
    build_return_matrix,
    with_sector,
)
from tests.comparison import assert_same_rows, run_reference_sql
from tests.rows import (
    at,
    make_daily_bars,
    make_company,
    collect_sorted_tuples,
    weekdays,
)
from tickerlake.analytics import comovement, indexes, lookalikes, quality, queries
from tickerlake.bronze.listings import read_snapshots
from tickerlake.silver.prices import read_returns, split_skewed_deliveries
from tickerlake.sources.inputs import STOCK_BARS


def test_approx_return_quantiles_are_within_rank_error(spark, market):
    returns = with_sector(run_sql_as_pandas("daily_log_returns", market), market)
    groups = dict(
        list(returns.groupby(["sector", returns["trade_date"].dt.year])["log_return"])
    )
    estimates = collect_sorted_tuples(
        queries.approx_return_quantiles(spark, market).fillna("?")
    )
    assert [row[:2] for row in estimates] == sorted(groups)
    for sector, year, count, *quantiles in estimates:
        values = groups[sector, year]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            assert (values < estimate).sum() <= (probability + 0.002) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * count - 1


def test_approx_active_ticker_counts_are_within_five_percent(spark, market):
    active_bars = with_sector(
        read_input_table("stock_bars", market).query("volume > 0"), market
    )
    exact_counts = {
        (sector, grain, period.start_time.date()): tickers.nunique()
        for grain, freq in (("month", "M"), ("year", "Y"))
        for (sector, period), tickers in active_bars.groupby(
            ["sector", active_bars["trade_date"].dt.to_period(freq)]
        )["ticker"]
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            queries.approx_active_tickers(spark, market).fillna("?")
        )
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def brute_force_similar_pairs(
    input_dir: str, threshold: float
) -> dict[tuple[str, str], float]:
    returns = build_return_matrix(input_dir)
    unit_vectors = returns / np.linalg.norm(returns, axis=0)
    cosine_similarity = unit_vectors.T @ unit_vectors
    pairs = itertools.combinations(sorted(returns), 2)
    return {
        pair: cosine_similarity.at[pair]
        for pair in pairs
        if cosine_similarity.at[pair] >= threshold
    }


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_similarity_search_has_no_false_positives_and_high_recall(
    spark, market, threshold
):
    exact_pairs = brute_force_similar_pairs(market, threshold)
    rows = collect_sorted_tuples(
        queries.approx_lookalike_tickers(spark, market, threshold)
    )
    assert rows == [
        (*pair, pytest.approx(exact_pairs[pair], abs=1e-12))
        for pair in sorted({row[:2] for row in rows})
    ]
    assert len(rows) >= len(exact_pairs) - len(exact_pairs) // 10 > 0


def test_blockwise_similarity_search_finds_all_pairs_of_identical_series(spark, tables):
    random_walks = np.exp(
        np.random.default_rng(2).normal(0, 0.02, (31, 130)).cumsum(axis=1)
    )
    bars = [
        row
        for i in range(60)
        for row in make_daily_bars(
            f"T{i}", "2024-01-01", random_walks[min(i, 30)].tolist()
        )
    ]
    input_dir = tables(stock_bars=bars)
    pairs_df = lookalikes.find_similar_pairs(
        read_returns(spark, input_dir), block_size=4
    )
    assert collect_sorted_tuples(pairs_df, "ticker_a", "ticker_b") == sorted(
        brute_force_similar_pairs(input_dir, 0.9)
    )


def test_money_weighted_return_discounts_inflows_to_first_close(spark, market):
    payments = run_sql_as_pandas("valid_payments", market).query("dividend_amount > 0")
    results_by_ticker = {
        ticker: values
        for ticker, *values in collect_sorted_tuples(
            queries.money_weighted_return(spark, market)
        )
    }
    for ticker, bars in (
        run_sql_as_pandas("priced_bars", market)
        .sort_values("trade_date")
        .groupby("ticker")
    ):
        (start_date, outlay), (end_date, proceeds) = (
            bars[["trade_date", "close_price"]].iloc[[0, -1]].to_numpy()
        )
        if (end_date - start_date).days >= 365:
            dividends = payments[
                (payments.ticker == ticker)
                & payments.dividend_date.between(start_date, end_date, "right")
            ]
            inflows = [
                *zip(dividends.dividend_date, dividends.dividend_amount, strict=True),
                (end_date, proceeds),
            ]
            *holding_summary, growth_factor = results_by_ticker.pop(ticker)
            assert holding_summary == [start_date, end_date, len(dividends)]
            present_value = sum(
                amount / growth_factor ** ((day - start_date).days / 365)
                for day, amount in inflows
            )
            assert present_value == pytest.approx(outlay, rel=1e-10)
    assert not results_by_ticker


def test_pairwise_correlations_match_reference_with_small_block_size(spark, odd_tables):
    members_df = indexes.get_current_members(read_snapshots(spark, odd_tables))
    correlations_df = comovement.compute_pairwise_correlations(
        members_df, read_returns(spark, odd_tables), block_size=3
    )
    assert_same_rows(
        correlations_df, run_reference_sql("index_pair_correlations", odd_tables)
    )


def test_price_revisions_match_reference_for_skewed_tickers(
    spark, odd_tables, as_if_large
):
    deliveries = split_skewed_deliveries(STOCK_BARS.read(spark, odd_tables), max_rows=0)
    assert_same_rows(
        quality.find_revisions(deliveries),
        run_reference_sql("price_revisions", odd_tables),
    )


def test_max_drawdown_starts_at_most_recent_peak(spark, tables):
    bars = make_daily_bars(
        "A", "2024-01-01", [10.0, 8.0, 10.0, 5.0, 5.0, None, 10.0, 5.0]
    )
    bars += make_daily_bars("UP", "2024-01-01", [1.0, 2.0])
    trading_dates = weekdays("2024-01-01", 8)
    drawdowns_df = queries.max_drawdown(spark, tables(stock_bars=bars))
    assert collect_sorted_tuples(drawdowns_df) == [
        ("A", -0.5, trading_dates[2], trading_dates[3], trading_dates[6]),
        ("UP", 0, None, None, None),
    ]


def test_spike_repair_uses_original_neighbours_and_ignores_level_shifts(spark, tables):
    bars = make_daily_bars(
        "A", "2024-01-01", [900.0, 4.0, 4.0, 400.0, 0.0, 9.0, 90.0, 90.0, 1.0]
    )
    assert collect_sorted_tuples(
        queries.price_spike_repair(spark, tables(stock_bars=bars))
    ) == [
        ("A", at("2024-01-04"), 400, 4, 9, 6),
        ("A", at("2024-01-08"), 9, 400, 90, pytest.approx(np.sqrt(400 * 90))),
    ]


def test_weekend_dividends_are_reinvested_together_at_next_close(spark, tables):
    payments = [("A", f"2024-01-{day:02}", 2.5) for day in (5, 6, 7, 10)]
    input_dir = tables(
        stock_bars=make_daily_bars("A", "2024-01-05", [10.0, 20.0, 40.0]),
        dividend_payments=payments,
    )
    holdings_df = queries.reinvested_total_return(spark, input_dir, investment=100)
    assert collect_sorted_tuples(
        holdings_df, "holding_value", "shares_held", "dividend"
    ) == [(100, 10, 0), (250, 12.5, 5), (500, 12.5, 0)]


def test_sector_spellings_are_grouped_by_listed_sector_or_normalised_name(
    spark, tables
):
    companies = [
        make_company("A", "Tech", listed_in="Information"),
        make_company("B", "Tech", listed_in="Information"),
        make_company("C", "Tech", listed_in="Industry"),
        make_company("D", "Information", listed_in="Information"),
        make_company("E", "information "),
        make_company("F", "Mining"),
        make_company("G", " ", listed_in="Information"),
    ]
    spellings_df = queries.sector_spellings(spark, tables(company_facts=companies))
    expected = {
        "Tech": "Tech",
        "Information": "Tech",
        "information ": "Tech",
        "Mining": "Mining",
    }
    assert (
        dict(collect_sorted_tuples(spellings_df, "sector", "preferred_sector"))
        == expected
    )
