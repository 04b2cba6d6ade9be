"""Gold tables that enrich silver data with derived metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tickerlake.silver.dimensions import with_company_columns
from tickerlake.silver.yearly import compute_yearly_facts
from tickerlake.sources.layers import YEAR_KEY


def traded_value() -> Column:
    return col("volume") * col("close_price")


def with_daily_metrics(bars: DataFrame) -> DataFrame:
    """Add the daily traded value and the daily price change, expressed as the close-to-open ratio."""
    return bars.withColumns(
        {
            "daily_transaction": traded_value(),
            "daily_stockprice_change": try_divide("close_price", "open_price"),
        }
    )


def scorecard(bars: DataFrame, dividends: DataFrame, companies: DataFrame) -> DataFrame:
    """Build one wide row per ticker and year with price data. Rows missing a fact or company are kept, with nulls."""
    activity_aggs = count("close_price").alias("trading_days"), F.sum(
        traded_value()
    ).alias("traded_value")
    profile_columns = "company_name", "sector", "sub_sector", "market_cap"
    metric_columns = (
        "trading_days",
        "traded_value",
        "total_dividends",
        "tsr",
        "return_value",
        "annual_volatility",
    )
    yearly_facts = with_company_columns(
        compute_yearly_facts(bars, dividends, *activity_aggs),
        companies,
        *profile_columns
    )
    return yearly_facts.select(*YEAR_KEY, *profile_columns, *metric_columns)
