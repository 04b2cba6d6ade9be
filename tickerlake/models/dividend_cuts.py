"""Logistic regression that predicts next year's dividend cuts and suspensions from one year of features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    exp,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    year,
)

from tickerlake.functions.dates import timestamp_ntz_literal
from tickerlake.models.evaluation import EvaluationResult, area_under_roc, linear_score
from tickerlake.silver.dimensions import with_company_columns
from tickerlake.silver.dividends import aggregate_daily_payments
from tickerlake.silver.prices import log_returns
from tickerlake.silver.yearly import group_by_ticker_year
from tickerlake.sources.layers import YEAR_KEY
from tickerlake.sources.workspace import materialize

TEST_YEAR = 2025
CUT_RATIO = 0.9

# An absolute daily log return above this is more likely a bad price or a stock split than a real market move.
_MAX_DAILY_MOVE = 0.2

# Maps each feature to (lower clipping bound, upper clipping bound, default for nulls).
_FEATURES = {
    "largest_payment": (1.0, 3.0, 1.0),
    "last_payment": (0.0, 1.0, 1.0),
    "repeated_share": (0.0, 1.0, 0.0),
    "overdue": (1.0, 2.0, 1.0),
    "price_return": (-1.0, 1.0, 0.0),
    "typical_move": (0.0, 0.05, 0.015),
    "days_without_prices": (0.0, 60.0, 0.0),
    "profit": (-0.5, 0.5, 0.08),
}


def build_payer_year_features(
    bars_df: DataFrame, dividends_df: DataFrame, companies_df: DataFrame, test_year: int
) -> DataFrame:
    """Build features and a next-year cut label for each dividend-paying ticker-year before `test_year`."""
    mean_payment = avg("amount")
    yearly_dividends_df = (
        aggregate_daily_payments(dividends_df)
        .groupBy("ticker", year("dividend_date").alias("year"))
        .agg(
            F.round(F.sum("amount"), 6).alias("total"),
            try_divide(F.max("amount"), mean_payment).alias("largest_payment"),
            try_divide(max_by("amount", "dividend_date"), mean_payment).alias(
                "last_payment"
            ),
            (1 - count("*") / F.sum("payment_count")).alias("repeated_share"),
            # Time from the last payment to year end, in average payment intervals (one year / payment dates).
            ((1 - F.max(dayofyear("dividend_date")) / 366) * count("*")).alias(
                "overdue"
            ),
        )
    )
    next_total = F.max("total").over(
        Window.partitionBy("ticker").orderBy("year").rangeBetween(1, 1)
    )
    was_cut = (
        F.round(try_divide(coalesce(next_total, lit(0.0)), "total"), 6) < CUT_RATIO
    )
    labelled_df = yearly_dividends_df.withColumn("was_cut", was_cut).filter(
        (col("total") > 0) & (col("year") < test_year)
    )

    clipped_return = _clamp(col("log_return"), -_MAX_DAILY_MOVE, _MAX_DAILY_MOVE)
    historical_bars_df = bars_df.filter(
        col("trade_date") < timestamp_ntz_literal(date(test_year, 1, 1))
    )
    price_features_df = group_by_ticker_year(log_returns(historical_bars_df)).agg(
        F.sum(clipped_return).alias("price_return"),
        avg(F.abs(clipped_return)).alias("typical_move"),
        (366 - F.max(dayofyear("trade_date"))).alias("days_without_prices"),
    )
    features_df = with_company_columns(
        labelled_df.join(price_features_df, list(YEAR_KEY), "left"),
        companies_df,
        "profit",
    )
    return features_df.withColumns(
        {
            name: _clamp(coalesce(name, lit(default)), low, high)
            for name, (low, high, default) in _FEATURES.items()
        }
    )


def predict_cuts(
    bars_df: DataFrame,
    dividends_df: DataFrame,
    companies_df: DataFrame,
    test_year: int = TEST_YEAR,
) -> EvaluationResult:
    """Train on cuts before `test_year`, and predict a cut probability for each prior-year dividend payer."""
    features_df = materialize(
        build_payer_year_features(bars_df, dividends_df, companies_df, test_year)
    )
    train_df = features_df.filter(col("year") + 1 < test_year)
    cut_count, sample_count = train_df.agg(count_if("was_cut"), count("*")).first()
    if 0 < cut_count < sample_count:
        feature_vector = array_to_vector(array(*_FEATURES)).alias("features")
        estimator = LogisticRegression(regParam=0.02, tol=1e-4)
        model = estimator.fit(
            train_df.select(
                feature_vector, col("was_cut").cast("double").alias("label")
            )
        )
        probability = 1 / (1 + exp(-linear_score(list(_FEATURES), model)))
    else:
        probability = lit((cut_count + 1) / (sample_count + 2))

    predictions_df = features_df.filter(col("year") + 1 == test_year).select(
        col("ticker").alias("symbol"),
        col("total").alias("previous_total"),
        "was_cut",
        probability.alias("cut_probability"),
    )
    return EvaluationResult(
        predictions_df,
        area_under_roc(predictions_df, "cut_probability", "was_cut", "symbol"),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
