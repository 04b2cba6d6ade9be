"""Dividend yield, growth and return analytics.

Payments are aggregated per ticker and date before they are combined with bars. Inexact date matches avoid a range
join by unioning prices and payments into one series per ticker and applying a window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    first,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    posexplode,
    product,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from tickerlake.analytics.series import resample_monthly
from tickerlake.functions.cashflows import internal_growth_factor
from tickerlake.functions.columns import before, cumulative_window
from tickerlake.functions.dates import epoch_day, as_date
from tickerlake.functions.numeric import relative_change
from tickerlake.settings import INITIAL_INVESTMENT
from tickerlake.silver.dividends import (
    aggregate_daily_payments,
    aggregate_positive_daily_payments,
    aggregate_yearly_payments,
)
from tickerlake.silver.prices import (
    filter_positive_closes,
    ticker_window,
    with_log_return,
)
from tickerlake.sources.layers import BAR_KEY

DAYS_PER_YEAR = 365
EVENT_MAX_LAG_DAYS = 7
EVENT_WINDOW_BARS = 5


def _union_closes_and_payments(closes: DataFrame, payments: DataFrame) -> DataFrame:
    """Union closes and payments. If the closes are already partitioned by ticker, only the payments are shuffled."""
    return closes.unionByName(payments.repartition("ticker"), allowMissingColumns=True)


def compute_trailing_yield(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute trailing 365-day dividends and dividend yield at each month's last close."""
    month_ends = resample_monthly(bars).select(
        "ticker",
        col("last_date").alias("trade_date"),
        "close_price",
        epoch_day("last_date").alias("day"),
    )
    payments = aggregate_daily_payments(dividends).withColumn(
        "day", epoch_day("dividend_date")
    )
    trailing_window = (
        Window.partitionBy("ticker").orderBy("day").rangeBetween(1 - DAYS_PER_YEAR, 0)
    )
    trailing_totals = _union_closes_and_payments(month_ends, payments).select(
        *BAR_KEY,
        "close_price",
        coalesce(F.sum("payment_count").over(trailing_window), lit(0)).alias(
            "payment_count"
        ),
        coalesce(F.sum("amount").over(trailing_window), lit(0.0)).alias(
            "trailing_dividends"
        ),
    )
    dividend_yield = col("trailing_dividends") / col("close_price")
    return trailing_totals.dropna(subset="trade_date").withColumn(
        "dividend_yield", dividend_yield
    )


def _align_payments_to_bars(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return positive closes with the sum and latest date of the positive payments since the previous bar."""
    closes = filter_positive_closes(bars).select(
        *BAR_KEY, "close_price", as_date("trade_date").alias("day")
    )
    payments = aggregate_positive_daily_payments(dividends).withColumn(
        "day", col("dividend_date")
    )
    # A payment has a null trade_date, so it sorts before the same day's bar and gets the same `bars_before` value.
    order_cols = "day", "trade_date"
    preceding_window = before(Window.partitionBy("ticker").orderBy(*order_cols))
    since_last_bar_window = before(
        Window.partitionBy("ticker", "bars_before").orderBy(*order_cols)
    )
    return (
        _union_closes_and_payments(closes, payments)
        .withColumn("bars_before", F.count("trade_date").over(preceding_window))
        .withColumns(
            {
                "paid": F.sum("amount").over(since_last_bar_window),
                "last_paid_on": F.max("dividend_date").over(since_last_bar_window),
            }
        )
        .dropna(subset="trade_date")
    )


def compute_reinvested_value(
    bars: DataFrame, dividends: DataFrame, investment: float = INITIAL_INVESTMENT
) -> DataFrame:
    """Compute the daily value of an investment made at each ticker's first close, reinvesting all later dividends."""
    history_window = cumulative_window(ticker_window())
    dividend = coalesce(when(col("bars_before") > 0, col("paid")), lit(0.0))
    initial_shares = investment / first("close_price").over(history_window)
    shares = initial_shares * product(1 + col("dividend") / col("close_price")).over(
        history_window
    )
    return (
        _align_payments_to_bars(bars, dividends)
        .select(*BAR_KEY, "close_price", dividend.alias("dividend"))
        .withColumn("shares_held", shares)
        .withColumn("holding_value", col("shares_held") * col("close_price"))
    )


def compute_event_returns(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute the mean return and share of negative returns per year, from five bars before a dividend to five after."""
    window_returns = array(
        *(
            lead("log_return", k).over(ticker_window())
            for k in range(-EVENT_WINDOW_BARS, EVENT_WINDOW_BARS + 1)
        )
    )
    events = (
        with_log_return(_align_payments_to_bars(bars, dividends))
        .withColumn("around", window_returns)
        .filter(datediff(as_date("trade_date"), "last_paid_on") <= EVENT_MAX_LAG_DAYS)
    )
    returns = events.select(
        year("trade_date").alias("year"),
        posexplode("around").alias("index", "log_return"),
    )
    return (
        returns.dropna()
        .groupBy("year", (col("index") - EVENT_WINDOW_BARS).alias("day_offset"))
        .agg(
            F.count("*").alias("event_count"),
            avg("log_return").alias("mean_return"),
            avg((col("log_return") < 0).cast("double")).alias("falling_share"),
        )
    )


def sum_yearly_dividends(dividends: DataFrame) -> DataFrame:
    """Sum payments per `symbol` and year, rounded to 6 decimals so floating-point error never reads as a raise or cut."""
    totals = aggregate_yearly_payments(dividends).withColumn(
        "total_dividends", F.round("total_dividends", 6)
    )
    return totals.withColumnRenamed("ticker", "symbol")


def compute_dividend_growth(dividends: DataFrame) -> DataFrame:
    """Compute each symbol's yearly dividends, year-over-year growth and streak of consecutive raises."""
    symbol_window = Window.partitionBy("symbol").orderBy("year")
    prior_year_total = F.max("total_dividends").over(symbol_window.rangeBetween(-1, -1))
    # Growth is null after a missing year, which resets the streak, so a streak only spans consecutive years.
    year_without_raise = when(
        col("growth").isNull() | (col("growth") <= 0), col("year")
    )
    return (
        sum_yearly_dividends(dividends)
        .withColumn(
            "growth",
            when(
                prior_year_total > 0,
                relative_change("total_dividends", prior_year_total),
            ),
        )
        .withColumn(
            "raise_streak", col("year") - F.max(year_without_raise).over(symbol_window)
        )
    )


def compute_money_weighted_returns(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute 1 + the annual IRR of holding a share from first to last close, for holdings of at least a year."""

    def years_held(end_date: Column | str) -> Column:
        return datediff(as_date(end_date), as_date("first_date")) / DAYS_PER_YEAR

    def build_inflow(amount: Column | str, inflow_date: Column | str) -> Column:
        return struct(
            years_held(inflow_date).alias("years"),
            (ln(amount) - ln("outlay")).alias("log_share"),
        )

    def is_in_holding_period(payment: Column) -> Column:
        return payment["dividend_date"].between(
            date_add(as_date("first_date"), 1), as_date("last_date")
        )

    holdings = (
        filter_positive_closes(bars)
        .groupBy("ticker")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            min_by("close_price", "trade_date").alias("outlay"),
            max_by("close_price", "trade_date").alias("proceeds"),
        )
    )
    # The collected array is bounded: at most one element per calendar day.
    schedule = sort_array(
        collect_list(struct("dividend_date", "amount", "payment_count"))
    )
    payments = (
        aggregate_positive_daily_payments(dividends)
        .groupBy("ticker")
        .agg(schedule.alias("payments"))
    )
    dividend_inflows = transform(
        "payments",
        lambda payment: build_inflow(payment["amount"], payment["dividend_date"]),
    )
    payment_count = aggregate(
        "payments.payment_count",
        lit(0).cast("bigint"),
        lambda total, count: total + count,
    )
    return (
        holdings.filter(years_held("last_date") >= 1)
        .join(payments, "ticker", "left")
        .withColumn(
            "payments", F.filter(coalesce("payments", array()), is_in_holding_period)
        )
        .withColumn(
            "inflows",
            array_append(dividend_inflows, build_inflow("proceeds", "last_date")),
        )
        .select(
            "ticker",
            "first_date",
            "last_date",
            payment_count.alias("payment_count"),
            internal_growth_factor(col("inflows")).alias("growth_factor"),
        )
    )
