"""Standalone transformation jobs. Each reads from `data_dir` and writes any output tables under `silver_root`."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.bronze.companies import parse_valid_profiles
from tickerlake.functions.numeric import annualise
from tickerlake.session import run_concurrently
from tickerlake.settings import (
    INITIAL_INVESTMENT,
    SUB_SECTOR_ID_OFFSET,
    TRADING_DAYS_PER_YEAR,
)
from tickerlake.silver import dimensions, dividends, history, prices, yearly
from tickerlake.silver.dimensions import read_companies, build_sector_dimensions
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.prices import read_bars
from tickerlake.sources.inputs import COMPANY_PROFILES, STOCK_BARS
from tickerlake.sources.layers import YEAR_KEY, SilverLayer
from tickerlake.sources.workspace import materialize


def stock_fact(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the price fact table (one bar per ticker and date) and a table of superseded and duplicate rows."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    with prices.split_skewed_deliveries(
        STOCK_BARS.read(spark, data_dir)
    ).sorted_out() as (bars, unused):
        writes = lambda: silver.prices.overwrite(
            bars
        ), lambda: silver.unused_deliveries.overwrite(unused)
        return run_concurrently(spark, *writes)[0]


def dividend_fact(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write every payment to the dividend fact table, with dates parsed and invalid values set to null."""
    return SilverLayer.for_output(spark, silver_root, data_dir).dividends.overwrite(
        read_dividends(spark, data_dir)
    )


def bar_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its daily log return, which is null where undefined."""
    return prices.compute_bar_returns(read_bars(spark, data_dir))


def daily_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's valid daily log returns, the input to all risk metrics."""
    return prices.read_returns(spark, data_dir)


def yearly_volatility(
    spark: SparkSession, data_dir: str, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute daily and annualised volatility for every ticker-year with returns, including the current year."""
    summary = yearly.yearly_summary(read_bars(spark, data_dir)).filter(
        "return_count > 0"
    )
    volatility = annualise("volatility", periods_per_year).alias("annual_volatility")
    return summary.select(*YEAR_KEY, "return_count", "volatility", volatility)


def annual_volatility(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Write the fact table of annualised volatility per ticker-year, excluding the latest year across all tickers."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    summary = materialize(yearly.yearly_summary(read_bars(spark, data_dir)))
    return silver.volatility.overwrite(
        yearly.annual_volatility(summary, periods_per_year)
    )


def yearly_price_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last close of every ticker-year, whether or not the ticker pays dividends."""
    return yearly.compute_price_endpoints(STOCK_BARS.read(spark, data_dir))


def yearly_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum valid dividend payments by ticker and year."""
    return dividends.aggregate_yearly_payments(read_dividends(spark, data_dir))


def annual_tsr(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    investment: float = INITIAL_INVESTMENT,
) -> DataFrame:
    """Write the annual total shareholder return fact table, including the ending value of `investment`."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    return silver.tsr.overwrite(yearly.read_annual_tsr(spark, data_dir, investment))


def standard_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze companies conformed to the star schema, before sector names are replaced by foreign keys."""
    return read_companies(spark, data_dir)


def sector_dimension(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the sector dimension with surrogate keys starting at 1."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    return silver.sectors.overwrite(
        build_sector_dimensions(read_companies(spark, data_dir)).sectors
    )


def sub_sector_dimension(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    offset: int = SUB_SECTOR_ID_OFFSET,
) -> DataFrame:
    """Write the sub-sector dimension with surrogate keys starting at `offset + 1`."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    return silver.sub_sectors.overwrite(
        build_sector_dimensions(read_companies(spark, data_dir), offset).sub_sectors
    )


def sector_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sector and sub-sector pairs with their names and keys."""
    companies = read_companies(spark, data_dir)
    return build_sector_dimensions(companies).combinations(companies)


def sector_bridge(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the bridge table of distinct sector and sub-sector key pairs."""
    return SilverLayer.for_output(spark, silver_root, data_dir).bridge.overwrite(
        sector_combinations(spark, data_dir)
    )


def company_dimension(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the company dimension with foreign keys in place of sector and sub-sector names."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    companies = read_companies(spark, data_dir)
    return silver.companies.overwrite(
        build_sector_dimensions(companies).keyed_companies(companies)
    )


def calendar_dimension(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the calendar dimension for every date in the price data and return it sorted by date."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    return silver.calendar.overwrite(
        dimensions.calendar(STOCK_BARS.read(spark, data_dir))
    ).orderBy("trade_date")


def ticker_dimension(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the ticker dimension with consecutive surrogate keys for all symbols in prices, dividends or companies."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    tables = (
        STOCK_BARS.read(spark, data_dir),
        read_dividends(spark, data_dir),
        read_companies(spark, data_dir),
    )
    return silver.tickers.overwrite(dimensions.tickers(*tables))


def company_history(
    spark: SparkSession, data_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each company's name, sector and sub-sector from its profile snapshots."""
    silver = SilverLayer.for_output(spark, silver_root, data_dir)
    profiles = parse_valid_profiles(COMPANY_PROFILES.read(spark, data_dir))
    return silver.company_history.overwrite(history.build_company_scd2(profiles))
