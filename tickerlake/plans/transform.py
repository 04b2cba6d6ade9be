"""Transformation stage: build four fact tables and five dimension tables from the three bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import run_concurrently
from tickerlake.silver import dimensions, prices, yearly
from tickerlake.silver.dividends import read_dividends
from tickerlake.sources.inputs import STOCK_BARS
from tickerlake.sources.layers import YEAR_KEY, BronzeLayer, SilverLayer


def build_silver(
    spark: SparkSession, bronze_root: str, silver_root: str, *, run_key: str = ""
) -> SilverLayer:
    """Overwrite the nine silver tables, and register the bronze inputs and derived results as temporary views.

    A single shuffle of the prices produces the price fact, the annual metrics, and the superseded and duplicate rows,
    which are written to a separate table.
    """
    BronzeLayer(spark, bronze_root).require_settled()
    silver = SilverLayer.for_output(spark, silver_root, bronze_root)
    raw_bars = STOCK_BARS.read(spark, bronze_root)
    dividends = read_dividends(spark, bronze_root)
    companies = dimensions.read_companies(spark, bronze_root)

    def store_prices() -> None:
        with prices.split_skewed_deliveries(raw_bars).sorted_out() as (
            bars,
            excluded_bars,
        ):
            run_concurrently(
                spark,
                lambda: silver.prices.overwrite(bars),
                lambda: silver.unused_deliveries.overwrite(excluded_bars),
                lambda: store_annual_facts(silver, bars, dividends),
            )

    with silver.rebuilding(run_key):
        run_concurrently(
            spark,
            store_prices,
            lambda: store_company_dimensions(silver, companies),
            lambda: silver.dividends.overwrite(dividends),
            lambda: silver.calendar.overwrite(dimensions.calendar(raw_bars)),
        )
    _register_temp_views(silver, raw_bars, dividends, companies)
    return silver


def store_annual_facts(
    silver: SilverLayer, bars: DataFrame, dividends: DataFrame
) -> None:
    """Write the yearly summary in one pass over the bars, then derive the TSR and volatility fact tables from it."""
    summary = silver.yearly_summary.overwrite(yearly.yearly_summary(bars))
    run_concurrently(
        silver.spark,
        lambda: silver.tsr.overwrite(yearly.annual_tsr(summary, dividends)),
        lambda: silver.volatility.overwrite(yearly.annual_volatility(summary)),
    )


def store_company_dimensions(silver: SilverLayer, companies: DataFrame) -> None:
    """Regenerate the sector and sub-sector surrogate keys, then write the bridge and company tables with them."""
    new_taxonomy = dimensions.build_sector_dimensions(companies)
    sectors, sub_sectors = run_concurrently(
        silver.spark,
        lambda: silver.sectors.overwrite(new_taxonomy.sectors),
        lambda: silver.sub_sectors.overwrite(new_taxonomy.sub_sectors),
    )
    stored_taxonomy = dimensions.SectorDimensions(sectors, sub_sectors)
    run_concurrently(
        silver.spark,
        lambda: silver.bridge.overwrite(stored_taxonomy.combinations(companies)),
        lambda: silver.companies.overwrite(stored_taxonomy.keyed_companies(companies)),
    )


def _register_temp_views(
    silver: SilverLayer, raw_bars: DataFrame, dividends: DataFrame, companies: DataFrame
) -> None:
    bars = silver.prices.read()
    taxonomy = dimensions.SectorDimensions(
        silver.sectors.read(), silver.sub_sectors.read()
    )
    # SQL notebooks use these view names to query the stage's inputs and intermediate results.
    views = {
        "stock_data_table": raw_bars,
        "dividend_data_table": dividends,
        "basic_company_data": companies,
        "stock_data_fact": bars,
        "log_returns": prices.compute_bar_returns(bars),
        "valid_log_returns": prices.log_returns(bars),
        "volatility": silver.yearly_summary.read()
        .filter("return_count > 0")
        .select(*YEAR_KEY, "volatility"),
        "annual_volatility": silver.volatility.read(),
        "Sector_Sub_industry_Combination": taxonomy.combinations(companies),
        "Sector": taxonomy.sectors,
        "Sub_Sector": taxonomy.sub_sectors,
        "Sector_Sub_Sector_ID_Combination": silver.bridge.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
