"""Backtest of holding each sector's top tickers by annual TSR for the following year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    last,
    lead,
    lit,
    make_date,
    product,
    sequence,
    when,
    year,
)

from tickerlake.analytics.income import compute_reinvested_value
from tickerlake.functions.columns import before
from tickerlake.operators.ranking import top_per_group
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.settings import INITIAL_INVESTMENT, TOP_N
from tickerlake.silver.dimensions import with_company_columns
from tickerlake.silver.dividends import aggregate_yearly_payments
from tickerlake.silver.yearly import with_shareholder_return, yearly_summary
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY
from tickerlake.sources.workspace import materialize


def backtest_sector_portfolios(
    bars: DataFrame,
    dividends: DataFrame,
    companies: DataFrame,
    days: DataFrame,
    top_n: int = TOP_N,
    investment: float = INITIAL_INVESTMENT,
) -> DataFrame:
    """Return each sector's portfolio value for every trading day in `days` after its first selection year.

    Each December 31, the portfolio is rebalanced equally across the `top_n` tickers with that year's highest TSR.
    During the next year, each position tracks its ticker with dividends reinvested, and is forward-filled when the
    price is missing. The value stays flat in years without holdings. Transaction costs are not modeled.
    """
    holdings = materialize(_select_holdings(bars, dividends, companies, top_n))
    # Small enough to broadcast: at most one row per calendar day.
    calendar = materialize(days.select("trade_date", year("trade_date").alias("year")))
    last_year = lit(calendar.agg(F.max("year")).first()[0]).cast("int")
    start_years = (
        holdings.groupBy("sector")
        .agg(F.min("year").alias("first_year"))
        .filter(col("first_year") <= last_year)
    )
    sector_years = start_years.select(
        "sector", explode(sequence("first_year", last_year)).alias("year")
    )
    ytd_growth = _compute_ytd_growth(holdings, bars, dividends, calendar)
    sector_days = sector_years.join(broadcast(calendar), "year").join(
        ytd_growth, ["sector", "trade_date"], "left"
    )

    sector_window = Window.partitionBy("sector").orderBy("trade_date")
    is_year_end = lead("year").over(sector_window) != col("year")
    prior_years_growth = coalesce(
        product("whole_year").over(before(sector_window)), lit(1.0)
    )
    portfolio_value = (investment * prior_years_growth * col("growth")).alias(
        "portfolio_value"
    )
    return (
        sector_days.fillna({"growth": 1.0, "holding_count": 0})
        .withColumn("whole_year", when(is_year_end, col("growth")))
        .select("sector", "trade_date", "holding_count", portfolio_value)
    )


def _select_holdings(
    bars: DataFrame, dividends: DataFrame, companies: DataFrame, top_n: int
) -> DataFrame:
    """Select holdings per sector and `year` by prior-year TSR, excluding tickers with no positive close to date."""
    ticker_years = yearly_summary(bars, F.max("close_price").alias("highest_close"))
    cumulative_window = Window.partitionBy("ticker").orderBy("year")
    eligible = ticker_years.withColumn(
        "highest_close", F.max("highest_close").over(cumulative_window)
    ).filter("highest_close > 0")
    returns = with_shareholder_return(
        eligible.join(aggregate_yearly_payments(dividends), list(YEAR_KEY))
    )
    candidates = with_company_columns(returns, companies, "sector").dropna(
        subset=["sector", "tsr"]
    )
    top_tickers = top_per_group(
        candidates, ["sector", "year"], [desc("tsr"), "ticker"], top_n
    )
    return top_tickers.select("sector", "ticker", (col("year") + 1).alias("year"))


def _compute_ytd_growth(
    holdings: DataFrame, bars: DataFrame, dividends: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the holding count and mean year-to-date growth factor per sector and trading day."""
    holding_bars = bars.join(
        broadcast_if_small(holdings.select("ticker")), "ticker", "left_semi"
    )
    reinvested_values = compute_reinvested_value(holding_bars, dividends).select(
        *BAR_KEY, "holding_value"
    )
    rebalance_date = make_date(col("year") - 1, lit(12), lit(31)).cast("timestamp_ntz")
    date_spine = holdings.join(broadcast(calendar), "year").unionByName(
        holdings.withColumn("trade_date", rebalance_date)
    )
    forward_filled_value = last("holding_value", True).over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    entry_value = first("level").over(
        Window.partitionBy(*YEAR_KEY).orderBy("trade_date")
    )
    return (
        date_spine.unionByName(reinvested_values, allowMissingColumns=True)
        .withColumn("level", forward_filled_value)
        .dropna(subset="sector")
        .withColumn("growth", col("level") / entry_value)
        .filter(year("trade_date") == col("year"))
        .groupBy("sector", "trade_date")
        .agg(
            count("*").cast("int").alias("holding_count"), avg("growth").alias("growth")
        )
    )
