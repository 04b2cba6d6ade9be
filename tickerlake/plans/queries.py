"""Multi-step jobs that read from `data_dir` and write to their own scratch lake in the shared directory.

To run them against a persistent lake, call the stage and maintenance functions with its root paths, or use the CLI.
Unless `replace` is set, jobs that publish only overwrite names in `schema` that belong to another such scratch run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerlake.bronze.companies import with_finite_profit
from tickerlake.bronze.dividends import read_all_histories
from tickerlake.bronze.prices import extract_landed_bars
from tickerlake.gold.layer import GOLD_SCHEMA, GoldLayer
from tickerlake.gold.reports import build_combined_report
from tickerlake.operators.changes import with_change_type
from tickerlake.plans import maintain, summaries
from tickerlake.plans.extract import extract_bronze
from tickerlake.plans.medallion import refresh_medallion, run_medallion
from tickerlake.plans.publish import publish_gold
from tickerlake.plans.transform import (
    build_silver,
    store_annual_facts,
    store_company_dimensions,
)
from tickerlake.session import run_concurrently
from tickerlake.settings import DEFAULT_WINDOW, LoadWindow
from tickerlake.silver.dimensions import read_companies, build_sector_dimensions
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.prices import read_bars
from tickerlake.sources import merge, schemas
from tickerlake.sources.inputs import COMPANY_FACTS, COMPANY_PROFILES, PRICE_DOWNLOADS
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY, BronzeLayer, SilverLayer
from tickerlake.sources.workspace import new_scratch_path


def bronze_extract(
    spark: SparkSession, data_dir: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the extraction stage and return the per-symbol coverage of the bronze tables."""
    return summaries.bronze_coverage(
        extract_bronze(spark, data_dir, new_scratch_path(spark), window)
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation stage and return control totals for the nine silver tables."""
    return summaries.silver_control_totals(
        build_silver(spark, data_dir, new_scratch_path(spark))
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transformation stage and reconcile bronze row counts against the loaded and excluded rows."""
    return summaries.silver_row_balance(
        data_dir, build_silver(spark, data_dir, new_scratch_path(spark))
    )


def _build_and_publish_lake(
    spark: SparkSession, data_dir: str, schema: str, replace: bool
) -> tuple[SilverLayer, GoldLayer]:
    silver = build_silver(spark, data_dir, new_scratch_path(spark))
    return silver, publish_gold(
        spark, silver.root, new_scratch_path(spark), replace=replace, schema=schema
    )


def gold_publish(
    spark: SparkSession, data_dir: str, schema: str = GOLD_SCHEMA, replace: bool = False
) -> DataFrame:
    """Build the silver layer, publish it to the gold schema, and list the published tables."""
    _, gold = _build_and_publish_lake(spark, data_dir, schema, replace)
    return summaries.gold_inventory(gold)


def gold_analytics_report(
    spark: SparkSession, data_dir: str, schema: str = GOLD_SCHEMA, replace: bool = False
) -> DataFrame:
    """Publish the gold tables and return the combined results of the five standard reports."""
    _, gold = _build_and_publish_lake(spark, data_dir, schema, replace)
    return build_combined_report(gold)


def medallion_run(
    spark: SparkSession,
    data_dir: str,
    window: LoadWindow = DEFAULT_WINDOW,
    schema: str = GOLD_SCHEMA,
    replace: bool = False,
) -> DataFrame:
    """Run all three stages on the landing data and return the published annual returns with company attributes."""
    roots = new_scratch_path(spark), new_scratch_path(spark), new_scratch_path(spark)
    return summaries.gold_returns(
        run_medallion(spark, data_dir, *roots, window, schema=schema, replace=replace)
    )


def medallion_refresh(
    spark: SparkSession,
    data_dir: str,
    window: LoadWindow = DEFAULT_WINDOW,
    schema: str = GOLD_SCHEMA,
    replace: bool = False,
) -> DataFrame:
    """Publish a lake from the stored tables, refresh it from the landing data, and return its ticker-year summary."""
    silver, gold = _build_and_publish_lake(spark, data_dir, schema, replace)
    return summaries.gold_years(
        refresh_medallion(
            spark, data_dir, silver.root, gold.root, window, schema=schema
        )
    )


def price_upsert(
    spark: SparkSession, data_dir: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the price fact table, upsert the new downloads, and return every bar with its change type."""
    silver = SilverLayer(spark, new_scratch_path(spark))
    silver.prices.overwrite(read_bars(spark, data_dir))
    changes = maintain.merge_prices(
        silver,
        extract_landed_bars(
            PRICE_DOWNLOADS.read(spark, data_dir), window, by_ticker=True
        ),
    )
    return with_change_type(silver.prices.read(), changes, BAR_KEY)


def annual_facts_refresh(
    spark: SparkSession, data_dir: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the annual facts, refresh ticker-years affected by new downloads, and return TSR joined with volatility."""
    silver = SilverLayer(spark, new_scratch_path(spark))
    dividends = read_dividends(spark, data_dir)
    bars = silver.prices.overwrite(read_bars(spark, data_dir))
    changes, _ = run_concurrently(
        spark,
        lambda: merge.get_pending_changes(
            silver.prices,
            extract_landed_bars(PRICE_DOWNLOADS.read(spark, data_dir), window),
        ),
        lambda: store_annual_facts(silver, bars, dividends),
    )
    maintain.refresh_annual_facts(silver, changes, dividends)
    return (
        silver.tsr.read()
        .drop("total_dividends")
        .join(silver.volatility.read(), list(YEAR_KEY), "full")
    )


def dividend_upsert(
    spark: SparkSession, data_dir: str, window: LoadWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the dividend fact table, overwrite the date ranges covered by fetched histories, and return the result."""
    silver = SilverLayer(spark, new_scratch_path(spark))
    silver.dividends.overwrite(read_dividends(spark, data_dir))
    maintain.merge_dividends(silver, read_all_histories(spark, data_dir), window)
    return silver.dividends.read()


def company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company table, upsert the latest profiles, and return every company with its change type."""
    bronze = BronzeLayer(spark, new_scratch_path(spark))
    bronze.companies.overwrite(with_finite_profit(COMPANY_FACTS.read(spark, data_dir)))
    changes = maintain.merge_companies(bronze, COMPANY_PROFILES.read(spark, data_dir))
    return with_change_type(
        bronze.companies.read().select(*schemas.COMPANIES), changes, ["symbol"]
    )


def durable_sub_sector_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sub-sector dimension, add new names from the latest profiles, and return it. Keys remain stable."""
    silver = SilverLayer(spark, new_scratch_path(spark))
    silver.sub_sectors.overwrite(
        build_sector_dimensions(read_companies(spark, data_dir)).sub_sectors
    )
    new_rows = maintain.extend_sub_sectors(
        silver, COMPANY_PROFILES.read(spark, data_dir)
    )
    new_flags = new_rows.select("sub_sector_id", lit(True).alias("is_new"))
    return (
        silver.sub_sectors.read()
        .join(new_flags, "sub_sector_id", "left")
        .fillna({"is_new": False})
    )


def company_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension, refresh it from the latest profiles, and return it. Keys remain stable."""
    bronze = BronzeLayer(spark, new_scratch_path(spark))
    silver = SilverLayer(spark, new_scratch_path(spark))
    bronze.companies.overwrite(COMPANY_FACTS.read(spark, data_dir))
    run_concurrently(
        spark,
        lambda: store_company_dimensions(silver, read_companies(spark, data_dir)),
        lambda: maintain.merge_companies(
            bronze, COMPANY_PROFILES.read(spark, data_dir)
        ),
    )
    maintain.refresh_company_dimensions(silver, bronze.companies.read())
    return silver.companies.read()
