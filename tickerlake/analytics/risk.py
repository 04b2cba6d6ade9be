"""Per-ticker risk metrics. Each window partition holds one ticker's bars, at most one per calendar day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    covar_pop,
    expm1,
    greatest,
    lead,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from tickerlake.functions.columns import cumulative_window
from tickerlake.operators.ranking import top_per_group
from tickerlake.operators.smoothing import with_exponential_moving_average
from tickerlake.settings import (
    BENCHMARK_TICKER,
    INITIAL_INVESTMENT,
    TRADING_DAYS_PER_YEAR,
)
from tickerlake.silver.prices import filter_positive_closes, ticker_window
from tickerlake.silver.yearly import group_by_ticker_year
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY

EWMA_DECAY = 0.94
MIN_RETURNS_PER_YEAR = 20
# 95% confidence level: the tail is the worst 1 in 20 days.
DAYS_PER_TAIL_DAY = 20


def ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute annualised volatility after each return from an EWMA of squared returns with decay factor `decay`."""
    squared_return = col("log_return") * col("log_return")
    smoothed = with_exponential_moving_average(
        returns, squared_return, decay, "ticker", "trade_date", "variance"
    )
    volatility = sqrt(col("variance") * TRADING_DAYS_PER_YEAR)
    return smoothed.select(*BAR_KEY, "log_return", volatility.alias("ewma_volatility"))


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Each close at the running maximum starts a new episode, so an episode's recovery date is the next one's peak date.
    """
    drawdown = (
        col("close_price")
        / F.max("close_price").over(cumulative_window(ticker_window()))
        - 1
    )
    peak_date = F.max(when(col("drawdown") == 0, col("trade_date"))).over(
        cumulative_window(ticker_window())
    )
    episodes = (
        filter_positive_closes(bars)
        .withColumn("drawdown", drawdown)
        .withColumn("peak_date", peak_date)
        .groupBy("ticker", "peak_date")
        .agg(
            F.min("drawdown").alias("max_drawdown"),
            min_by("trade_date", struct("drawdown", "trade_date")).alias("trough_date"),
        )
        .withColumn(
            "recovery_date",
            lead("peak_date").over(Window.partitionBy("ticker").orderBy("peak_date")),
        )
    )
    max_drawdowns = top_per_group(
        episodes, ["ticker"], ["max_drawdown", "trough_date"], 1
    )
    has_drawdown = col("max_drawdown") < 0
    date_columns = (
        when(has_drawdown, col(name)).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return max_drawdowns.select("ticker", "max_drawdown", *date_columns)


def compute_value_at_risk(
    returns: DataFrame, position: float = INITIAL_INVESTMENT
) -> DataFrame:
    """Compute a position's one-day 95% historical value at risk and expected shortfall per ticker and year."""
    rank_window = Window.partitionBy(*YEAR_KEY).orderBy("log_return")
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return_count = col("return_count")
    loss = -expm1("log_return") * position
    return (
        returns.withColumn("year", year("trade_date"))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "return_count": count("*").over(year_window),
            }
        )
        .filter(
            (return_count >= MIN_RETURNS_PER_YEAR)
            & (col("rank") <= ceil(return_count / DAYS_PER_TAIL_DAY))
        )
        .groupBy(*YEAR_KEY, return_count)
        # Floating-point error can put the mean of equal losses slightly below their minimum, so clamp it.
        .agg(
            F.min(loss).alias("value_at_risk"),
            greatest(avg(loss), F.min(loss)).alias("expected_shortfall"),
        )
    )


def market_beta(returns: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Regress daily returns on the benchmark's same-day returns, per ticker and year."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    # Safe to broadcast: one ticker has at most one row per calendar day, regardless of market size.
    benchmark_returns = returns.filter(col("ticker") == benchmark).select(
        "trade_date", col("log_return").alias("market")
    )
    covariance = when(has_variance("market"), covar_pop("log_return", "market"))
    beta = try_divide(covariance, var_pop("market"))
    correlation = try_divide(
        covariance, sqrt(var_pop("market") * var_pop("log_return"))
    )
    return (
        group_by_ticker_year(returns.join(broadcast(benchmark_returns), "trade_date"))
        .agg(
            count("*").alias("pair_count"),
            beta.alias("beta"),
            ((avg("log_return") - beta * avg("market")) * TRADING_DAYS_PER_YEAR).alias(
                "alpha"
            ),
            when(has_variance("log_return"), correlation).alias("correlation"),
        )
        .filter(col("pair_count") >= MIN_RETURNS_PER_YEAR)
    )
