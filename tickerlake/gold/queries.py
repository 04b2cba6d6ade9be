"""Individual gold tables and the standard reports, computed directly from the bronze tables in `data_dir`.

Existing lake tables are only overwritten when `replace` is set. A run without a gold root writes a scratch table to the
shared folder, and may reuse a registered table name only if it belongs to another scratch table.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.gold import metrics, reports
from tickerlake.gold.layer import GOLD_SCHEMA, PRICES, SCORECARD, GoldLayer, GoldTable
from tickerlake.settings import TOP_N
from tickerlake.silver.dimensions import read_companies
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.prices import read_bars
from tickerlake.silver.yearly import read_annual_tsr
from tickerlake.sources.layers import Layer


def _prepare_gold_output(
    spark: SparkSession,
    data_dir: str,
    gold_root: str | None,
    schema: str,
    table: GoldTable,
    replace: bool,
) -> GoldLayer:
    gold = GoldLayer(spark, Layer.for_output(spark, gold_root, data_dir).root, schema)
    if not replace:
        gold.require_unpublished(table)
    gold.create_schema()
    return gold


def daily_stock_metrics(
    spark: SparkSession,
    data_dir: str,
    gold_root: str | None = None,
    schema: str = GOLD_SCHEMA,
    replace: bool = False,
) -> DataFrame:
    """Publish the gold price table: every bar with its traded value and close-to-open ratio."""
    gold = _prepare_gold_output(spark, data_dir, gold_root, schema, PRICES, replace)
    return gold.publish(PRICES, metrics.with_daily_metrics(read_bars(spark, data_dir)))


def company_year_scorecard(
    spark: SparkSession,
    data_dir: str,
    gold_root: str | None = None,
    schema: str = GOLD_SCHEMA,
    replace: bool = False,
) -> DataFrame:
    """Publish a wide gold table of each company's profile, trading activity, return and risk per year."""
    gold = _prepare_gold_output(spark, data_dir, gold_root, schema, SCORECARD, replace)
    tables = (
        read_bars(spark, data_dir),
        read_dividends(spark, data_dir),
        read_companies(spark, data_dir),
    )
    return gold.publish(SCORECARD, metrics.scorecard(*tables))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average close and volume per US week of the year, across all tickers and years."""
    return reports.weekly_trend(read_bars(spark, data_dir)).sorted()


def best_tsr(spark: SparkSession, data_dir: str, count: int = TOP_N) -> DataFrame:
    """Return the ticker-years with the highest total shareholder return."""
    return reports.best_tsr(read_annual_tsr(spark, data_dir), count).sorted()


def worst_tsr(spark: SparkSession, data_dir: str, count: int = TOP_N) -> DataFrame:
    """Return the ticker-years with the lowest total shareholder return, nulls first."""
    return reports.worst_tsr(read_annual_tsr(spark, data_dir), count).sorted()


def best_tsr_change(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the largest improvements in a ticker's annual total shareholder return."""
    return reports.best_tsr_change(read_annual_tsr(spark, data_dir), count).sorted()


def sector_dividend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's average dividend payment and its percentage of total dividends."""
    return reports.sector_dividend_share(
        read_dividends(spark, data_dir), read_companies(spark, data_dir)
    ).sorted()
