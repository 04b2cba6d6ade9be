"""Dividend payments with parsed dates. Duplicate rows represent separate payments, so they are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from tickerlake.functions.dates import parse_iso_date
from tickerlake.functions.numeric import finite
from tickerlake.sources.inputs import DIVIDEND_PAYMENTS


def cast_dividends(bronze_dividends: DataFrame) -> DataFrame:
    """Parse dividend dates and set invalid dates and non-finite amounts to null. No rows are dropped."""
    return bronze_dividends.withColumns(
        {
            "dividend_date": parse_iso_date("dividend_date"),
            "dividend_amount": finite("dividend_amount"),
        }
    )


def read_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_dividends(DIVIDEND_PAYMENTS.read(spark, data_dir))


def valid_payments(dividends: DataFrame) -> DataFrame:
    """Drop rows missing a date or amount, and rename `symbol` to `ticker` to match the price tables."""
    return dividends.dropna(
        subset=["dividend_date", "dividend_amount"]
    ).withColumnRenamed("symbol", "ticker")


def aggregate_daily_payments(dividends: DataFrame) -> DataFrame:
    """Sum and count payments by ticker and date, so each ticker has at most one row per calendar day."""
    return (
        valid_payments(dividends)
        .groupBy("ticker", "dividend_date")
        .agg(
            F.sum("dividend_amount").alias("amount"), count("*").alias("payment_count")
        )
    )


def aggregate_positive_daily_payments(dividends: DataFrame) -> DataFrame:
    return aggregate_daily_payments(dividends.filter(col("dividend_amount") > 0))


def aggregate_yearly_payments(dividends: DataFrame) -> DataFrame:
    """Count and sum payments by ticker and calendar year."""
    return (
        valid_payments(dividends)
        .groupBy("ticker", year("dividend_date").alias("year"))
        .agg(
            count("*").alias("payment_count"),
            F.sum("dividend_amount").alias("total_dividends"),
        )
    )
