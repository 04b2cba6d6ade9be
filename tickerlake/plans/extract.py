"""Extraction stage: load raw landing data into the three bronze tables."""

from functools import partial

from pyspark.sql import SparkSession

from tickerlake.bronze import companies, dividends, listings, prices
from tickerlake.bronze.quarantine import set_aside
from tickerlake.errors import MissingMembersTableError
from tickerlake.session import run_concurrently
from tickerlake.settings import DEFAULT_WINDOW, LoadWindow
from tickerlake.sources.inputs import LANDED
from tickerlake.sources.layers import BronzeLayer


def extract_bronze(
    spark: SparkSession,
    input_dir: str,
    bronze_root: str,
    window: LoadWindow = DEFAULT_WINDOW,
    *,
    run_key: str = "",
) -> BronzeLayer:
    """Overwrite the bronze prices, companies and dividends tables. Invalid records are quarantined with a reason."""
    bronze = BronzeLayer.for_output(spark, bronze_root, input_dir)
    landing_dfs = [source.read(spark, input_dir) for source in LANDED]
    pages_df, price_downloads_df, profiles_df, dividend_histories_df = landing_dfs
    if pages_df.filter(listings.extract_members_table().isNotNull()).isEmpty():
        raise MissingMembersTableError(
            f"no listing page in {input_dir} has a table of class {listings.MEMBERS_TABLE_CLASS}"
        )

    def write_companies() -> None:
        latest_profiles_df = companies.get_latest_profiles(profiles_df)
        bronze.companies.overwrite(
            companies.fill_from_listings(
                latest_profiles_df, listings.get_latest_listings(pages_df)
            )
        )

    with bronze.rebuilding(run_key):
        run_concurrently(
            spark,
            lambda: bronze.prices.overwrite(
                prices.extract_landed_bars(price_downloads_df, window)
            ),
            write_companies,
            lambda: bronze.dividends.overwrite(
                dividends.extract_landed_payments(dividend_histories_df, window)
            ),
            *(
                partial(set_aside, bronze, source, df)
                for source, df in zip(LANDED, landing_dfs, strict=True)
            ),
        )
    return bronze
