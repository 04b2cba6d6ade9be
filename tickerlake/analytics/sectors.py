"""Sector metrics. One sector can cover much of the market, so rows are partially aggregated first to limit skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    min_by,
    product,
    struct,
    unix_date,
    when,
)

from tickerlake.functions.columns import cumulative_window
from tickerlake.functions.dates import period_start
from tickerlake.functions.numeric import relative_change, weighted_mean
from tickerlake.gold.metrics import traded_value
from tickerlake.operators.ranking import middle_values
from tickerlake.silver.dimensions import with_company_columns
from tickerlake.silver.prices import compute_simple_returns, filter_positive_closes

INDEX_BASE = 100


def _positive_market_cap() -> Column:
    return when(col("market_cap") > 0, col("market_cap"))


def filter_traded_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a positive close and a positive volume."""
    return filter_positive_closes(bars).filter(col("volume") > 0)


def roll_up_performance(yearly_facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up annual return and volatility to sub-sector, sector and market level.

    Returns have 3 decimal places, so exact medians can be computed from a small histogram of ticker counts per return.
    """
    group_keys = ["year", "grain", "sector", "sub_sector"]
    grain = when(grouping("sector") == 1, "market").when(
        grouping("sub_sector") == 1, "sector"
    )
    grouping_sets = [
        ["year", "tsr"],
        ["year", "tsr", "sector"],
        ["year", "tsr", "sector", "sub_sector"],
    ]
    histogram = (
        with_company_columns(
            yearly_facts.dropna(subset="tsr"),
            companies,
            "sector",
            "sub_sector",
            "market_cap",
        )
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            grain.otherwise("sub_sector").alias("grain"),
            count("*").alias("tickers"),
            F.sum(_positive_market_cap().cast("double")).alias("cap"),
            avg("annual_volatility").alias("volatility"),
            count("annual_volatility").alias("volatility_count"),
        )
    )
    return (
        histogram.withColumn("middle", middle_values(group_keys, "tsr", "tickers"))
        .groupBy(*group_keys)
        .agg(
            F.sum("tickers").alias("ticker_count"),
            weighted_mean("tsr", "tickers").alias("mean_tsr"),
            avg("middle").alias("median_tsr"),
            weighted_mean("tsr", "cap").alias("cap_weighted_tsr"),
            weighted_mean("volatility", "volatility_count").alias("mean_volatility"),
        )
    )


def compute_market_structure(companies: DataFrame) -> DataFrame:
    """Compute each sub-sector's size, share of its sector, cap-weighted margin and largest company."""
    market_cap = _positive_market_cap()
    total_market_cap = F.sum(market_cap.cast("double"))
    largest_symbol = min_by(
        "symbol", when(market_cap.isNotNull(), struct(-market_cap, "symbol"))
    )
    return companies.groupBy("sector", "sub_sector").agg(
        count("*").alias("company_count"),
        total_market_cap.alias("total_market_cap"),
        (
            total_market_cap
            / F.sum(total_market_cap).over(Window.partitionBy("sector"))
        ).alias("share_of_sector"),
        weighted_mean("profit", market_cap).alias("weighted_profit"),
        largest_symbol.alias("largest_symbol"),
    )


def compute_weekly_turnover(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute traded value per sector and ISO week, with market share and week-over-week change."""
    ticker_weeks = (
        filter_traded_bars(bars)
        .groupBy("ticker", period_start("trade_date", "week").alias("week_start"))
        .agg(F.sum(traded_value()).alias("traded_value"))
    )
    sector_weeks = (
        with_company_columns(ticker_weeks, companies, "sector")
        .groupBy("sector", "week_start")
        .agg(
            F.sum("traded_value").alias("traded_value"),
            count("*").alias("ticker_count"),
        )
    )
    previous_week_window = (
        Window.partitionBy("sector")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return sector_weeks.withColumns(
        {
            "market_share": col("traded_value")
            / F.sum("traded_value").over(Window.partitionBy("week_start")),
            "weekly_change": relative_change(
                "traded_value", F.max("traded_value").over(previous_week_window)
            ),
        }
    )


def compute_index_levels(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute a daily equal-weighted price index per sector, with a base value of 100."""
    sector_returns = (
        with_company_columns(compute_simple_returns(bars), companies, "sector")
        .filter(col("sector").isNotNull())
        .groupBy("sector", "trade_date")
        .agg(count("*").alias("ticker_count"), avg("gain").alias("mean_gain"))
    )
    history_window = cumulative_window(
        Window.partitionBy("sector").orderBy("trade_date")
    )
    return sector_returns.withColumn(
        "index_level", INDEX_BASE * product(1 + col("mean_gain")).over(history_window)
    )


def compute_index_weights(members: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute member count and market cap weight per index and sector. Unmatched members get a null sector."""
    total_market_cap = F.sum(_positive_market_cap().cast("double"))
    return (
        with_company_columns(members, companies, "sector", "market_cap")
        .groupBy("url", "sector")
        .agg(
            count("*").alias("member_count"),
            total_market_cap.alias("total_market_cap"),
            (
                total_market_cap
                / F.sum(total_market_cap).over(Window.partitionBy("url"))
            ).alias("weight"),
        )
    )
