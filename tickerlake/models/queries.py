"""Entry points that fit each model to the tables in `data_dir`. Test metrics are logged and saved to `output_root`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake.analytics.indexes import get_current_members
from tickerlake.bronze.listings import read_snapshots
from tickerlake.models import clusters
from tickerlake.models.dividend_cuts import TEST_YEAR, predict_cuts
from tickerlake.models.factors import FACTOR_COUNT, compute_risk_factors
from tickerlake.models.garch import fit_garch
from tickerlake.models.risk_parity import compute_risk_parity_weights
from tickerlake.models.sector_imputation import impute_sectors
from tickerlake.models.volatility_forecast import CUTOFF, forecast_volatility
from tickerlake.silver.dimensions import read_companies
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.prices import read_bars, read_returns
from tickerlake.silver.yearly import read_yearly_facts
from tickerlake.sources.layers import Layer


def risk_return_clusters(
    spark: SparkSession, data_dir: str, cluster_count: int = clusters.CLUSTER_COUNT
) -> DataFrame:
    """Assign each company-year to a risk/return cluster."""
    return clusters.risk_return_clusters(
        read_yearly_facts(spark, data_dir), cluster_count
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast monthly volatility per ticker from the cutoff onward and evaluate against a previous-month baseline."""
    output_layer = Layer.for_output(spark, output_root, data_dir)
    return forecast_volatility(read_returns(spark, data_dir), cutoff).reported(
        output_layer, "volatility_forecast"
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return fit_garch(read_returns(spark, data_dir))


def sector_imputation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return each ticker's recorded sector and the one predicted from its returns, evaluated on held-out tickers."""
    output_layer = Layer.for_output(spark, output_root, data_dir)
    result = impute_sectors(
        read_returns(spark, data_dir), read_companies(spark, data_dir)
    )
    return result.reported(output_layer, "sector_imputation")


def dividend_cut_prediction(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Predict each dividend payer's probability of a cut in the test year, evaluated by ROC AUC."""
    output_layer = Layer.for_output(spark, output_root, data_dir)
    input_dfs = (
        read_bars(spark, data_dir),
        read_dividends(spark, data_dir),
        read_companies(spark, data_dir),
    )
    return predict_cuts(*input_dfs, test_year).reported(
        output_layer, "dividend_cut_prediction"
    )


def statistical_risk_factors(
    spark: SparkSession, data_dir: str, factor_count: int = FACTOR_COUNT
) -> DataFrame:
    """Extract the leading common factors from the daily returns of all tickers."""
    return compute_risk_factors(read_returns(spark, data_dir), factor_count)


def index_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for each index's current members."""
    return compute_risk_parity_weights(
        get_current_members(read_snapshots(spark, data_dir)),
        read_returns(spark, data_dir),
    )
