"""Forecast next month's volatility with a regression on lagged monthly volatility, pooled over all tickers.

The regression is fitted in log space, so it forecasts a median, which minimises mean absolute error. The features
include rolling medians because one bad price can corrupt a single month's volatility.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    percentile,
    stddev_samp,
)

from tickerlake.functions.dates import period_start
from tickerlake.functions.numeric import annualise
from tickerlake.models.evaluation import EvaluationResult, linear_score
from tickerlake.settings import TRADING_DAYS_PER_YEAR
from tickerlake.sources.workspace import materialize

CUTOFF = date(2025, 7, 1)
MIN_RETURNS_PER_MONTH = 10

# Added before the log transform to avoid log(0) for months with constant prices.
_VOLATILITY_FLOOR = 0.01
_FEATURES = ["month_1", "month_2", "month_3", "quarter_median", "year_median"]


def build_monthly_features(returns_df: DataFrame) -> DataFrame:
    """Build features for ticker-months with enough returns in each of the prior three months, using only past data."""
    monthly_df = (
        returns_df.groupBy(
            "ticker", period_start("trade_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("returns"),
            annualise(stddev_samp("log_return"), TRADING_DAYS_PER_YEAR).alias(
                "realised_volatility"
            ),
        )
        .filter(col("returns") >= MIN_RETURNS_PER_MONTH)
        .withColumn("label", ln(col("realised_volatility") + _VOLATILITY_FLOOR))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month_start")
    return monthly_df.withColumns(
        {
            "previous_volatility": F.lag("realised_volatility").over(ticker_window),
            **{
                f"month_{lag}": F.lag("label", lag).over(ticker_window)
                for lag in (1, 2, 3)
            },
            "quarter_median": percentile("label", 0.5).over(
                ticker_window.rowsBetween(-3, -1)
            ),
            "year_median": percentile("label", 0.5).over(
                ticker_window.rowsBetween(-12, -1)
            ),
            "is_unbroken": add_months(F.lag("month_start", 3).over(ticker_window), 3)
            == col("month_start"),
        }
    ).filter("is_unbroken")


def forecast_volatility(
    returns_df: DataFrame, cutoff: date = CUTOFF
) -> EvaluationResult:
    """Train on months that ended before the cutoff and forecast months from the cutoff onward."""
    features_df = materialize(build_monthly_features(returns_df))
    train_df = features_df.filter(add_months("month_start", 1) <= lit(cutoff))
    if train_df.isEmpty():
        log_forecast = col("year_median")
    else:
        assembled_df = train_df.select(
            "label", array_to_vector(array(*_FEATURES)).alias("features")
        )
        log_forecast = linear_score(
            _FEATURES,
            LinearRegression(solver="normal", regParam=1e-3).fit(assembled_df),
        )

    forecasts_df = features_df.filter(col("month_start") >= lit(cutoff)).select(
        "ticker",
        "month_start",
        "realised_volatility",
        "previous_volatility",
        greatest(exp(log_forecast) - _VOLATILITY_FLOOR, lit(0.0)).alias(
            "forecast_volatility"
        ),
    )
    realised = col("realised_volatility")
    metrics_df = forecasts_df.agg(
        count("*").alias("test_months"),
        avg(F.abs(col("forecast_volatility") - realised)).alias("forecast_error"),
        avg(F.abs(col("previous_volatility") - realised)).alias("last_month_error"),
    )
    return EvaluationResult(forecasts_df, metrics_df)
