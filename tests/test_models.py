"""Tests for fitted models: exact results are checked against brute force, and predictions on held-out data."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import run_sql_as_pandas, build_return_matrix
from tests.comparison import assert_same_rows
from tests.rows import collect_sorted_tuples, weekdays
from tickerlake.models import queries
from tickerlake.models.clusters import risk_return_clusters
from tickerlake.models.dividend_cuts import predict_cuts
from tickerlake.models.factors import compute_risk_factors
from tickerlake.models.risk_parity import compute_risk_parity_weights
from tickerlake.models.sector_imputation import impute_sectors
from tickerlake.models.volatility_forecast import forecast_volatility
from tickerlake.silver.dimensions import read_companies
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.prices import read_bars, read_returns


@pytest.fixture
def large_sample(data_root) -> str:
    return str(data_root / "sf0.1")


def test_company_years_are_assigned_to_the_nearest_centroid(spark, market):
    result_pdf = queries.risk_return_clusters(spark, market).toPandas()
    expected_pdf = run_sql_as_pandas("company_year_scorecard", market).dropna(
        subset=["tsr", "annual_volatility"]
    )
    assert sorted(zip(result_pdf.ticker, result_pdf.year, strict=True)) == sorted(
        zip(expected_pdf.ticker, expected_pdf.year, strict=True)
    )

    points = result_pdf[["tsr", "annual_volatility"]].transform(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = points.groupby(result_pdf.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.98
    assert (
        distances[result_pdf.index, result_pdf.cluster_id].sum()
        <= (points**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("distinct_points", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, distinct_points):
    rows = [(f"T{i}", 2024, float(i % distinct_points), 0.2) for i in range(8)]
    facts_df = spark.createDataFrame(
        rows, "ticker string, year int, tsr double, annual_volatility double"
    )
    assert set(
        collect_sorted_tuples(risk_return_clusters(facts_df), "tsr", "cluster_id")
    ) == {(n, n) for n in range(distinct_points)}


def test_volatility_forecast_beats_previous_month_baseline(
    spark, large_sample, tmp_path
):
    result_pdf = queries.volatility_forecast(
        spark, large_sample, str(tmp_path)
    ).toPandas()
    mae = (
        result_pdf[["forecast_volatility", "previous_volatility"]]
        .sub(result_pdf.realised_volatility, axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_volatility"] < mae["previous_volatility"]
    reported_scores = spark.read.parquet(
        f"{tmp_path}/volatility_forecast_scores"
    ).first()
    assert list(reported_scores) == pytest.approx([len(result_pdf), *mae])


def test_forecasts_cover_months_with_three_prior_months_of_realised_volatility(
    spark, odd_tables
):
    returns_pdf = run_sql_as_pandas("daily_log_returns", odd_tables)
    returns_by_month = returns_pdf.groupby(
        ["ticker", returns_pdf.trade_date.dt.to_period("M")]
    ).log_return
    realised = (returns_by_month.std() * np.sqrt(252))[
        returns_by_month.size() >= 10
    ].to_dict()
    expected = [
        (
            ticker,
            month.start_time.date(),
            pytest.approx(volatility),
            pytest.approx(realised[ticker, month - 1]),
        )
        for (ticker, month), volatility in sorted(realised.items())
        if month >= pd.Period("2025-07")
        and all((ticker, month - lag) in realised for lag in (1, 2, 3))
    ]
    rows = collect_sorted_tuples(queries.volatility_forecast(spark, odd_tables))
    assert [row[:4] for row in rows] == expected
    assert all(0 <= row[4] < np.inf for row in rows)


def test_volatility_forecast_has_no_lookahead_bias(spark, odd_tables):
    returns_df = read_returns(spark, odd_tables)
    scaled_return = col("log_return") * when(
        col("trade_date") >= "2025-08-01", 5
    ).otherwise(1)
    original_df, perturbed_df = (
        forecast_volatility(df)
        .predictions.filter("month_start <= '2025-08-01'")
        .drop("realised_volatility")
        for df in (returns_df, returns_df.withColumn("log_return", scaled_return))
    )
    assert_same_rows(perturbed_df, original_df)


def evaluate_garch_params(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the GARCH(1,1) log-likelihood and one-step-ahead variance for each (alpha, beta) pair."""
    long_run_variance = np.mean(returns**2)
    variance = np.full(len(alpha), long_run_variance)
    log_likelihood = 0
    for log_return in returns:
        log_likelihood -= (np.log(2 * np.pi * variance) + log_return**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * log_return**2
            + beta * variance
        )
    return log_likelihood, variance


def test_garch_fits_are_consistent_with_parameters_and_no_worse_than_grid_search(
    spark, market
):
    grid = [
        (alpha / 20, beta / 20)
        for alpha, beta in itertools.product(range(20), repeat=2)
        if alpha + beta < 20
    ]
    fits = {
        row.ticker: row for row in queries.garch_volatility_fit(spark, market).collect()
    }
    for ticker, returns in (
        run_sql_as_pandas("daily_log_returns", market)
        .sort_values("trade_date")
        .groupby("ticker")
        .log_return
    ):
        if len(returns) >= 250 and returns.any():
            fit = fits.pop(ticker)
            log_likelihoods, variances = evaluate_garch_params(
                returns.to_numpy(), *np.transpose([(fit.alpha, fit.beta), *grid])
            )
            assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
            assert (fit.return_count, fit.long_run_variance) == (
                len(returns),
                pytest.approx(np.mean(returns**2)),
            )
            assert fit.log_likelihood == pytest.approx(log_likelihoods[0], rel=1e-10)
            assert fit.log_likelihood >= log_likelihoods.max() - 1e-6
            assert fit.next_volatility == pytest.approx(
                np.sqrt(252 * variances[0]), rel=1e-10
            )
    assert not fits


def test_sector_imputation_beats_majority_class_baseline_on_held_out_tickers(
    spark, large_sample, tmp_path
):
    result_pdf = queries.sector_imputation(
        spark, large_sample, str(tmp_path)
    ).toPandas()
    labelled_pdf = result_pdf.dropna(subset="known_sector")
    accuracy = (labelled_pdf.predicted_sector == labelled_pdf.known_sector).mean()
    baseline_accuracy = labelled_pdf.known_sector.value_counts(normalize=True).max()
    assert result_pdf.predicted_sector.isin(labelled_pdf.known_sector).all()
    assert 1 - accuracy <= 0.6 * (1 - baseline_accuracy)
    reported_scores = spark.read.parquet(f"{tmp_path}/sector_imputation_scores").first()
    assert list(reported_scores) == pytest.approx(
        [len(labelled_pdf), accuracy, baseline_accuracy]
    )


def test_incorrect_sector_label_does_not_leak_into_its_own_prediction(
    spark, odd_tables
):
    mislabelled_sector = when(col("symbol") == "S0", "A sector of its own").otherwise(
        col("sector")
    )
    companies_df = read_companies(spark, odd_tables).withColumn(
        "sector", mislabelled_sector
    )
    predictions_df = impute_sectors(
        read_returns(spark, odd_tables), companies_df
    ).predictions
    assert ("S0", "A sector of its own", "Software") in collect_sorted_tuples(
        predictions_df
    )


def test_sector_predictions_do_not_depend_on_broadcast_limit(spark, odd_tables):
    inputs = read_returns(spark, odd_tables), read_companies(spark, odd_tables)
    assert_same_rows(
        impute_sectors(*inputs, max_cells=60_000).predictions,
        impute_sectors(*inputs).predictions,
    )


def test_dividend_cut_auc_beats_chance_in_the_test_year(spark, large_sample, tmp_path):
    result_pdf = queries.dividend_cut_prediction(
        spark, large_sample, str(tmp_path)
    ).toPandas()
    margins = np.subtract.outer(
        *(
            result_pdf.cut_probability[result_pdf.was_cut == label].to_numpy()
            for label in (True, False)
        )
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.6
    reported_scores = spark.read.parquet(
        f"{tmp_path}/dividend_cut_prediction_scores"
    ).first()
    assert reported_scores.area_under_roc == pytest.approx(auc)


def test_every_prior_year_dividend_payer_gets_a_label_and_probability(
    spark, odd_tables
):
    totals = (
        run_sql_as_pandas("yearly_dividends", odd_tables)
        .set_index(["ticker", "year"])
        .total_dividends.round(6)
        .to_dict()
    )
    expected = [
        (symbol, total, round(totals.get((symbol, 2025), 0) / total, 6) < 0.9)
        for (symbol, year), total in sorted(totals.items())
        if year == 2024 and total > 0
    ]
    rows = collect_sorted_tuples(queries.dividend_cut_prediction(spark, odd_tables))
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)


def test_cut_probabilities_have_no_leakage_from_the_test_year(spark, odd_tables):
    bars_df, dividends_df, companies_df = (
        read(spark, odd_tables) for read in (read_bars, read_dividends, read_companies)
    )
    truncated_inputs = bars_df.filter("year(trade_date) < 2025"), dividends_df.filter(
        "year(dividend_date) < 2025"
    )
    full_result_df, truncated_result_df = (
        predict_cuts(*inputs, companies_df).predictions
        for inputs in ((bars_df, dividends_df), truncated_inputs)
    )
    assert_same_rows(
        full_result_df.drop("was_cut"), truncated_result_df.drop("was_cut")
    )


def test_risk_factors_are_the_leading_eigenvectors(spark, market):
    returns_pdf = build_return_matrix(market)
    unit_vectors = (returns_pdf / np.linalg.norm(returns_pdf, axis=0)).to_numpy()
    second_moments = unit_vectors @ unit_vectors.T / unit_vectors.shape[1]
    result_pdf = compute_risk_factors(read_returns(spark, market), 3).toPandas()
    factors = result_pdf.pivot(
        index="trade_date", columns="factor_number", values="factor_value"
    )
    explained_shares = (
        result_pdf.groupby("factor_number").explained_share.first().to_numpy()
    )

    assert list(factors.index) == list(returns_pdf.index)
    np.testing.assert_allclose(
        explained_shares, np.linalg.eigvalsh(second_moments)[:-4:-1], rtol=0, atol=1e-9
    )
    np.testing.assert_allclose(factors.T @ factors, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        second_moments @ factors, factors * explained_shares, atol=1e-6
    )


def test_risk_parity_gives_members_equal_risk_contributions(spark, market):
    returns_pdf = build_return_matrix(market)
    members_pdf = run_sql_as_pandas("index_snapshot_members", market)
    eligible_pdf = members_pdf[
        members_pdf.next_fetched_at.isna()
        & members_pdf.symbol.isin(returns_pdf.columns)
    ]
    result_pdf = queries.index_risk_parity(spark, market).toPandas()
    assert sorted(zip(result_pdf.url, result_pdf.ticker, strict=True)) == sorted(
        zip(eligible_pdf.url, eligible_pdf.symbol, strict=True)
    )
    for _, index_pdf in result_pdf.groupby("url"):
        weights = index_pdf.weight.to_numpy()
        contributions = weights * (
            returns_pdf[index_pdf.ticker].cov().to_numpy() @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-8)


def make_returns_df(spark, returns: dict[str, np.ndarray]):
    days = weekdays("2021-01-01", len(next(iter(returns.values()))))
    wide_pdf = pd.DataFrame(returns, index=pd.Index(days, name="trade_date"))
    return spark.createDataFrame(
        pa.table(
            wide_pdf.melt(
                var_name="ticker", value_name="log_return", ignore_index=False
            )
        )
    )


@pytest.mark.parametrize("block_size", [10_000, 50], ids=["in one task", "in blocks"])
def test_risk_contributions_are_equal_with_more_members_than_days(spark, block_size):
    rng = np.random.default_rng(4)
    return_matrix = rng.normal(0, 0.02, (130, 124))
    returns = {f"T{i:03}": series for i, series in enumerate(return_matrix)}
    members_df = spark.createDataFrame(
        [("wide", ticker) for ticker in returns], "url string, ticker string"
    )
    weights_df = compute_risk_parity_weights(
        members_df, make_returns_df(spark, returns), block_size
    )
    weights = np.array([weight for _, _, weight in collect_sorted_tuples(weights_df)])
    contributions = weights * (np.cov(return_matrix) @ weights)
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-8)


def test_risk_parity_weights_are_null_when_a_zero_variance_portfolio_exists(spark):
    returns = np.random.default_rng(4).normal(0, 0.02, 124)
    rows = [("hedged", "LONG"), ("hedged", "SHORT"), ("lone", "LONG")]
    members_df = spark.createDataFrame(rows, "url string, ticker string")
    weights_df = compute_risk_parity_weights(
        members_df, make_returns_df(spark, {"LONG": returns, "SHORT": -returns})
    )
    assert collect_sorted_tuples(weights_df, "url", "weight") == [
        ("hedged", None),
        ("hedged", None),
        ("lone", 1),
    ]


def test_sector_imputation_handles_sectors_exceeding_default_broadcast_limit(spark):
    returns = {
        f"T{i}": series
        for i, series in enumerate(
            np.random.default_rng(4).normal(0, 0.02, (1_100, 824))
        )
    }
    companies_df = spark.createDataFrame(
        [(ticker, ticker) for ticker in returns], "symbol string, sector string"
    )
    predictions_df = impute_sectors(
        make_returns_df(spark, returns), companies_df
    ).predictions
    assert predictions_df.dropna().count() == 1_100
