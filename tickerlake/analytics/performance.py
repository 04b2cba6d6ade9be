"""Ticker returns and cross-sectional performance rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    when,
    year,
)

from tickerlake.analytics.series import resample_monthly
from tickerlake.functions.dates import month_number
from tickerlake.functions.numeric import relative_change
from tickerlake.operators.ranking import top_per_group, with_quantile_bucket
from tickerlake.settings import TOP_N
from tickerlake.silver.dimensions import with_company_columns
from tickerlake.silver.dividends import aggregate_yearly_payments
from tickerlake.silver.prices import filter_positive_closes
from tickerlake.silver.yearly import group_by_ticker_year
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY


def get_tsr_extremes(
    annual_tsr: DataFrame, companies: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each year's best and worst tickers by non-null TSR, with company name and sector."""
    candidates = annual_tsr.dropna(subset="tsr").withColumn(
        "side", explode(lit(["best", "worst"]))
    )
    sort_key = when(col("side") == "best", -col("tsr")).otherwise(col("tsr"))
    extremes = top_per_group(candidates, ["year", "side"], [sort_key, "ticker"], top_n)
    company_cols = "company_name", "sector"
    return with_company_columns(extremes, companies, *company_cols).select(
        "year", "side", "place", "ticker", *company_cols, "tsr"
    )


def compute_ytd_performance(bars: DataFrame) -> DataFrame:
    """Compute each bar's year-to-date and rest-of-year returns from its ticker's first and last close of the year."""
    year_window = Window.partitionBy("ticker", year("trade_date"))
    return bars.select(
        *BAR_KEY,
        "close_price",
        min_by("close_price", "trade_date").over(year_window).alias("beginning_price"),
        max_by("close_price", "trade_date").over(year_window).alias("ending_price"),
    ).withColumns(
        {
            "ytd_return": relative_change("close_price", "beginning_price"),
            "rest_of_year_return": relative_change("ending_price", "close_price"),
        }
    )


def compute_total_returns(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Split yearly returns into price and dividends. Unlike the TSR fact, use only positive closes and keep non-payers."""
    yearly_prices = group_by_ticker_year(filter_positive_closes(bars)).agg(
        min_by("close_price", "trade_date").alias("beginning_price"),
        max_by("close_price", "trade_date").alias("ending_price"),
    )
    yearly_dividends = aggregate_yearly_payments(dividends).drop("payment_count")
    ticker_years = yearly_prices.join(yearly_dividends, list(YEAR_KEY), "left").fillna(
        {"total_dividends": 0.0}
    )
    price_return = relative_change("ending_price", "beginning_price")
    dividend_return = col("total_dividends") / col("beginning_price")
    return ticker_years.withColumns(
        {
            "price_return": price_return,
            "dividend_return": dividend_return,
            "total_return": price_return + dividend_return,
        }
    )


def get_risk_adjusted_leaders(
    yearly_facts: DataFrame, companies: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top tickers by return per unit of volatility for each sector and year."""
    candidates = (
        with_company_columns(
            yearly_facts.filter(col("annual_volatility") > 0), companies, "sector"
        )
        .dropna(subset=["tsr", "sector"])
        .withColumn("return_per_risk", col("tsr") / col("annual_volatility"))
    )
    leaders = top_per_group(
        candidates, ["sector", "year"], [desc("return_per_risk"), "ticker"], top_n
    )
    return leaders.select(
        "sector",
        "year",
        "place",
        "ticker",
        "tsr",
        "annual_volatility",
        "return_per_risk",
    )


def count_quintile_transitions(annual_tsr: DataFrame) -> DataFrame:
    """Count ticker transitions between return quintiles from one year to the next."""
    non_null_tsr = annual_tsr.dropna(subset="tsr").select(*YEAR_KEY, "tsr")
    ranked = with_quantile_bucket(
        non_null_tsr, ["year"], ["tsr", "ticker"], 5, "to_quintile"
    )
    prior_year_window = (
        Window.partitionBy("ticker").orderBy("year").rangeBetween(-1, -1)
    )
    transitions = ranked.withColumn(
        "from_quintile", F.max("to_quintile").over(prior_year_window)
    ).dropna(subset="from_quintile")
    counts = transitions.groupBy("year", "from_quintile", "to_quintile").agg(
        count("*").alias("ticker_count")
    )
    from_quintile_total = F.sum("ticker_count").over(
        Window.partitionBy("year", "from_quintile")
    )
    return counts.withColumn("share", col("ticker_count") / from_quintile_total)


def compute_momentum_decile_returns(bars: DataFrame) -> DataFrame:
    """Compute mean monthly returns per decile of 12-1 momentum (the past year's return, excluding the latest month)."""

    def lag_close(months_ago: int) -> Column:
        month_window = Window.partitionBy("ticker").orderBy("month")
        return F.max("close_price").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )

    monthly_momentum = (
        resample_monthly(bars)
        .withColumn("month", month_number("month_start"))
        .select(
            "ticker",
            "month_start",
            relative_change(lag_close(2), lag_close(13)).alias("momentum"),
            relative_change("close_price", lag_close(1)).alias("gain"),
        )
    )
    ranked = with_quantile_bucket(
        monthly_momentum.dropna(), ["month_start"], ["momentum", "ticker"], 10, "decile"
    )
    return ranked.groupBy("month_start", "decile").agg(
        count("*").alias("ticker_count"),
        avg("momentum").alias("mean_momentum"),
        avg("gain").alias("mean_gain"),
    )
