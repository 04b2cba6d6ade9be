"""Summaries of each stage's stored output, for operators to validate a run."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickerlake.gold import layer
from tickerlake.silver.dimensions import (
    SectorDimensions,
    read_companies,
    with_company_columns,
)
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.yearly import group_by_ticker_year
from tickerlake.sources.inputs import STOCK_BARS
from tickerlake.sources.layers import YEAR_KEY, BronzeLayer, SilverLayer
from tickerlake.sources.tables import ParquetTable


def bronze_coverage(bronze: BronzeLayer) -> DataFrame:
    """Summarize company, price and dividend coverage for every symbol in any bronze table."""
    profile_columns = "company_name", "sector", "industry"
    companies = bronze.companies.read().select(
        "symbol", lit(True).alias("has_company"), *profile_columns
    )
    prices = (
        bronze.prices.read()
        .groupBy(col("ticker").alias("symbol"))
        .agg(
            count("*").alias("bar_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    dividends = (
        bronze.dividends.read()
        .groupBy("symbol")
        .agg(
            count("*").alias("payment_count"),
            F.sum("dividend_amount").alias("total_paid"),
        )
    )
    coverage = companies.join(prices, "symbol", "full").join(
        dividends, "symbol", "full"
    )
    return coverage.fillna(
        {"has_company": False, "bar_count": 0, "payment_count": 0, "total_paid": 0.0}
    )


def silver_control_totals(silver: SilverLayer) -> DataFrame:
    """Return each silver table's row count, plus the non-null count and sum of its control column."""

    def compute_totals(table: ParquetTable, control_column: str) -> DataFrame:
        folder, name = table.path.split("/")[-2:]
        return table.read().agg(
            lit(name).alias("table_name"),
            lit(folder).alias("folder"),
            count("*").alias("row_count"),
            count(control_column).alias("control_count"),
            F.sum(col(control_column).cast("double")).alias("control_total"),
        )

    table_totals = [
        compute_totals(silver.prices, "close_price"),
        compute_totals(silver.dividends, "dividend_amount"),
        compute_totals(silver.volatility, "annual_volatility"),
        compute_totals(silver.tsr, "return_value"),
        compute_totals(silver.sectors, "sector_id"),
        compute_totals(silver.sub_sectors, "sub_sector_id"),
        compute_totals(silver.bridge, "sub_sector_id"),
        compute_totals(silver.companies, "sector_id"),
        compute_totals(silver.calendar, "day_of_year"),
    ]
    return reduce(DataFrame.unionByName, table_totals)


def silver_row_balance(bronze_root: str, silver: SilverLayer) -> DataFrame:
    """Reconcile row counts per subject and year: bronze rows should equal silver rows plus excluded rows."""

    def select_counts(
        df: DataFrame, subject: str, year: Column, count_column: str
    ) -> DataFrame:
        row_count = col("row_count") if "row_count" in df.columns else lit(1)
        return df.select(
            lit(subject).alias("subject"),
            year.alias("year"),
            row_count.alias(count_column),
        )

    spark = silver.spark
    trade_year = F.year("trade_date")
    dividend_year = F.year("dividend_date")
    null_year = lit(None)
    metrics = bronze_count, silver_count, excluded_count = (
        "bronze_rows",
        "silver_rows",
        "set_aside_rows",
    )
    count_dfs = [
        select_counts(
            STOCK_BARS.read(spark, bronze_root), "prices", trade_year, bronze_count
        ),
        select_counts(silver.prices.read(), "prices", trade_year, silver_count),
        select_counts(
            silver.unused_deliveries.read(), "prices", trade_year, excluded_count
        ),
        select_counts(
            read_dividends(spark, bronze_root), "dividends", dividend_year, bronze_count
        ),
        select_counts(
            silver.dividends.read(), "dividends", dividend_year, silver_count
        ),
        select_counts(
            read_companies(spark, bronze_root), "companies", null_year, bronze_count
        ),
        select_counts(silver.companies.read(), "companies", null_year, silver_count),
    ]
    counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals = (
        counts.groupBy("subject", "year")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0, metrics)
    )
    return totals.withColumn(
        "is_balanced", col(bronze_count) == col(silver_count) + col(excluded_count)
    )


def gold_inventory(gold: layer.GoldLayer) -> DataFrame:
    """List each published table with its view name, folder, row count and column count."""

    def summarize_table(publication: layer.Publication) -> DataFrame:
        df = gold.read(publication.table)
        return df.agg(
            lit(publication.table.name).alias("table_name"),
            lit(publication.view).alias("view_name"),
            lit(publication.table.folder).alias("folder"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, layer.PUBLICATIONS))


def gold_years(gold: layer.GoldLayer) -> DataFrame:
    """Join across the star schema to return trading totals, TSR, volatility and company attributes per ticker-year."""
    taxonomy = SectorDimensions(gold.read(layer.SECTORS), gold.read(layer.SUB_SECTORS))
    companies = taxonomy.named_companies(gold.read(layer.COMPANIES))
    trading_totals = group_by_ticker_year(gold.read(layer.PRICES)).agg(
        count("*").alias("bar_count"), F.sum("daily_transaction").alias("traded_value")
    )
    returns = gold.read(layer.TSR).drop("beginning_price", "ending_price")
    join_keys = list(YEAR_KEY)
    ticker_years = trading_totals.join(returns, join_keys, "left").join(
        gold.read(layer.VOLATILITY), join_keys, "left"
    )
    return with_company_columns(
        ticker_years,
        companies,
        "company_name",
        "sector_id",
        "sector",
        "sub_sector_id",
        "sub_sector",
    )


def gold_returns(gold: layer.GoldLayer) -> DataFrame:
    """Return metrics and company attributes for ticker-years with a published return, omitting surrogate keys."""
    metrics = "total_dividends", "tsr", "return_value", "annual_volatility"
    years_with_returns = gold_years(gold).filter(col("total_dividends").isNotNull())
    return years_with_returns.select(
        *YEAR_KEY, *metrics, "company_name", "sector", "sub_sector", "traded_value"
    )
