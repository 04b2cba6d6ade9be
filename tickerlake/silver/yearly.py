"""Yearly fact tables: total shareholder return (TSR) and annualised volatility."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    make_date,
    max_by,
    min_by,
    stddev_samp,
    try_divide,
    when,
    year,
)

from tickerlake.functions.dates import epoch_day
from tickerlake.functions.numeric import annualise, finite
from tickerlake.settings import INITIAL_INVESTMENT, TRADING_DAYS_PER_YEAR
from tickerlake.silver.dividends import read_dividends, aggregate_yearly_payments
from tickerlake.silver.prices import read_bars, with_log_return
from tickerlake.sources import schemas
from tickerlake.sources.inputs import STOCK_BARS
from tickerlake.sources.layers import YEAR_KEY
from tickerlake.sources.workspace import materialize


def group_by_ticker_year(df: DataFrame) -> GroupedData:
    return df.groupBy("ticker", year("trade_date").alias("year"))


def price_endpoint_aggregates() -> list[Column]:
    """Return aggregate expressions for the most recently fetched close, even if null, on the first and last dates.

    Rows without a date are ignored. Trade date and fetch delay are encoded as one exact numeric ordering key, with the
    date scaled to take precedence over any delay in seconds. Ordering by a struct of the two would force a sort-based
    aggregation.
    """
    close = finite("close_price")
    date_key = epoch_day("trade_date") * 10**12
    delay = (col("fetched_at") - col("trade_date")).cast("decimal(18, 6)")
    return [
        max_by(close, delay - date_key).alias("beginning_price"),
        max_by(close, delay + date_key).alias("ending_price"),
    ]


def compute_price_endpoints(deliveries: DataFrame) -> DataFrame:
    """Return the first and last close of each ticker-year.

    With partial aggregation, each task shuffles one row per ticker-year regardless of how many deliveries it reads.
    """
    return group_by_ticker_year(deliveries).agg(*price_endpoint_aggregates())


def yearly_summary(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the price aggregates for both yearly fact tables, plus any `extra_aggs`, in a single pass.

    A year's first return is measured against the last close of the ticker's previous year with bars.
    """
    return group_by_ticker_year(with_log_return(bars)).agg(
        min_by("close_price", "trade_date").alias("beginning_price"),
        max_by("close_price", "trade_date").alias("ending_price"),
        count("log_return").alias("return_count"),
        stddev_samp("log_return").alias("volatility"),
        *extra_aggs,
    )


def compute_incremental_summary(
    prior_summary: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Compute the yearly summary of `new_bars`, which must cover whole years after each ticker's `prior_summary`.

    Only the last close of a prior year is needed, so each is represented by one synthetic year-end bar.
    """
    year_end_bars = prior_summary.select(
        "ticker",
        make_date("year", lit(12), lit(31)).cast("timestamp_ntz").alias("trade_date"),
        col("ending_price").alias("close_price"),
        lit(False).alias("is_later"),
    )
    bars = (
        new_bars.withColumn("is_later", lit(True))
        .select(*year_end_bars.columns)
        .union(year_end_bars)
    )
    return (
        yearly_summary(bars, bool_or("is_later").alias("is_later"))
        .filter("is_later")
        .drop("is_later")
    )


def with_shareholder_return(
    summary: DataFrame, investment: float = INITIAL_INVESTMENT
) -> DataFrame:
    """Add `tsr`, rounded to 3 decimals, and `return_value`, the ending value of `investment` rounded to cents."""
    growth = try_divide(col("ending_price") + col("total_dividends"), "beginning_price")
    return summary.withColumns(
        {"tsr": F.round(growth - 1, 3), "return_value": F.round(growth * investment, 2)}
    )


def annual_tsr(
    endpoints: DataFrame, dividends: DataFrame, investment: float = INITIAL_INVESTMENT
) -> DataFrame:
    """Build the TSR fact table for ticker-years with a dividend payment, including partial and current years."""
    joined = endpoints.join(aggregate_yearly_payments(dividends), list(YEAR_KEY))
    return with_shareholder_return(joined, investment).select(*schemas.ANNUAL_TSR)


def read_annual_tsr(
    spark: SparkSession, data_dir: str, investment: float = INITIAL_INVESTMENT
) -> DataFrame:
    endpoints = compute_price_endpoints(STOCK_BARS.read(spark, data_dir))
    return annual_tsr(endpoints, read_dividends(spark, data_dir), investment)


def _is_closed_year(summary: DataFrame) -> Column:
    """Return a predicate for rows that have returns and precede the latest year with returns for any ticker."""
    has_returns = col("return_count") > 0
    return has_returns & (
        col("year") < summary.filter(has_returns).select(F.max("year")).scalar()
    )


def annual_volatility(
    summary: DataFrame, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Build the volatility fact table, excluding the latest year across all tickers.

    `summary` is scanned twice, so it should be stored or materialized.
    """
    volatility = annualise("volatility", periods_per_year).alias("annual_volatility")
    return summary.filter(_is_closed_year(summary)).select(*YEAR_KEY, volatility)


def compute_yearly_facts(
    bars: DataFrame, dividends: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the TSR and volatility columns for every ticker-year with bars, null where a fact table has no row."""
    summary = materialize(yearly_summary(bars, *extra_aggs))
    volatility = when(
        _is_closed_year(summary), annualise("volatility", TRADING_DAYS_PER_YEAR)
    )
    ticker_years = summary.withColumn("annual_volatility", volatility)
    return with_shareholder_return(
        ticker_years.join(aggregate_yearly_payments(dividends), list(YEAR_KEY), "left")
    )


def read_yearly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_yearly_facts(
        read_bars(spark, data_dir), read_dividends(spark, data_dir)
    )
