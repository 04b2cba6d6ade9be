"""Individual extraction jobs. Each reads raw landing data from `data_dir` and writes under `bronze_root`."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickerlake.bronze import companies, dividends, listings, prices
from tickerlake.bronze.quarantine import set_aside
from tickerlake.bronze.rejects import count_rejects
from tickerlake.session import run_concurrently
from tickerlake.settings import DEFAULT_WINDOW, LoadWindow
from tickerlake.sources.inputs import (
    COMPANY_PROFILES,
    DIVIDEND_HISTORIES,
    LANDED,
    LISTING_PAGES,
    PRICE_DOWNLOADS,
)
from tickerlake.sources.layers import BronzeLayer


def listing_extract(
    spark: SparkSession, data_dir: str, bronze_root: str | None = None
) -> DataFrame:
    """Extract index members with name, sector and sub-sector from all listing pages. Quarantine invalid records."""
    pages = LISTING_PAGES.read(spark, data_dir)
    set_aside(
        BronzeLayer.for_output(spark, bronze_root, data_dir), LISTING_PAGES, pages
    )
    return listings.extract_member_rows(pages).drop("fetched_at")


def price_landing(
    spark: SparkSession,
    data_dir: str,
    bronze_root: str | None = None,
    window: LoadWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write bronze prices: one bar per ticker and trading day in the load window, from the latest download."""
    bronze = BronzeLayer.for_output(spark, bronze_root, data_dir)
    bars = bronze.prices.overwrite(
        prices.extract_landed_bars(PRICE_DOWNLOADS.read(spark, data_dir), window)
    )
    return bars.drop(*prices.DOWNLOAD_ORDER)


def company_profile_parse(
    spark: SparkSession, data_dir: str, bronze_root: str | None = None
) -> DataFrame:
    """Parse each symbol's latest valid profile into typed columns. Quarantine failed fetches."""
    profiles = COMPANY_PROFILES.read(spark, data_dir)
    set_aside(
        BronzeLayer.for_output(spark, bronze_root, data_dir), COMPANY_PROFILES, profiles
    )
    return companies.get_latest_profiles(profiles)


def company_gap_fill(
    spark: SparkSession, data_dir: str, bronze_root: str | None = None
) -> DataFrame:
    """Write bronze companies from the latest profiles, filling missing names and sectors from listing pages."""
    filled_profiles = companies.fill_from_listings(
        companies.get_latest_profiles(COMPANY_PROFILES.read(spark, data_dir)),
        listings.get_latest_listings(LISTING_PAGES.read(spark, data_dir)),
    )
    return BronzeLayer.for_output(spark, bronze_root, data_dir).companies.overwrite(
        filled_profiles
    )


def dividend_landing(
    spark: SparkSession,
    data_dir: str,
    bronze_root: str | None = None,
    window: LoadWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write bronze dividends for the load window. Quarantine failed fetches and malformed payments."""
    bronze = BronzeLayer.for_output(spark, bronze_root, data_dir)
    histories = DIVIDEND_HISTORIES.read(spark, data_dir)
    payments, _ = run_concurrently(
        spark,
        lambda: bronze.dividends.overwrite(
            dividends.extract_landed_payments(histories, window)
        ),
        lambda: set_aside(bronze, DIVIDEND_HISTORIES, histories),
    )
    return payments


def landing_rejects(
    spark: SparkSession, data_dir: str, bronze_root: str | None = None
) -> DataFrame:
    """Quarantine invalid records from all landing tables and count the rejects per input row and reason."""
    bronze = BronzeLayer.for_output(spark, bronze_root, data_dir)
    writes = (
        partial(set_aside, bronze, source, source.read(spark, data_dir))
        for source in LANDED
    )
    return count_rejects(
        reduce(DataFrame.unionByName, run_concurrently(spark, *writes))
    )
