"""Per-ticker price series transformations: trading calendar alignment, monthly resampling and rolling statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    try_sum,
    when,
)

from tickerlake.functions.dates import period_start
from tickerlake.functions.numeric import annualise, relative_change
from tickerlake.functions.trailing import trailing_high, trailing_mean
from tickerlake.settings import TRADING_DAYS_PER_YEAR
from tickerlake.silver.prices import (
    filter_positive_closes,
    ticker_window,
    with_log_return,
)
from tickerlake.sources.layers import BAR_KEY

VOLATILITY_WINDOW_BARS = 21


def get_trading_days(prices: DataFrame) -> DataFrame:
    """Return the distinct trade dates, numbered sequentially in `day_index`.

    The result has at most one row per calendar day regardless of input size, so it is small enough to number in a
    single partition and to broadcast in downstream joins.
    """
    days = prices.select("trade_date").distinct()
    return days.withColumn("day_index", row_number().over(Window.orderBy("trade_date")))


def forward_fill_closes(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close across all trading days between its first and last positive close."""
    closes = filter_positive_closes(bars).join(broadcast(days), "trade_date")
    fill_end_index = coalesce(lead("day_index").over(ticker_window()) - 1, "day_index")
    filled_closes = closes.withColumn("held_until", fill_end_index).select(
        "ticker",
        "close_price",
        col("trade_date").alias("price_date"),
        explode(sequence("day_index", "held_until")).alias("day_index"),
    )
    is_filled = (col("price_date") < col("trade_date")).alias("is_filled")
    return filled_closes.join(broadcast(days), "day_index").select(
        *BAR_KEY, "close_price", "price_date", is_filled
    )


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Resample daily bars with a positive close to one bar per ticker and month."""
    return (
        filter_positive_closes(bars)
        .groupBy("ticker", period_start("trade_date", "month").alias("month_start"))
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.max("close_price").alias("high_close"),
            F.min("close_price").alias("low_close"),
            try_sum("volume").alias("volume"),
            count("*").alias("bar_count"),
            F.max("trade_date").alias("last_date"),
        )
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Build monthly bars with the month-over-month return, which is null if the previous calendar month has no bar."""
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    monthly_return = when(
        is_consecutive,
        relative_change("close_price", lag("close_price").over(month_window)),
    )
    return (
        resample_monthly(bars)
        .drop("last_date")
        .withColumn("monthly_return", monthly_return)
    )


def compute_rolling_statistics(bars: DataFrame) -> DataFrame:
    """Compute moving averages, the one-year high and one-month volatility. Windows are row-based and must be full."""
    window = ticker_window()
    rolling_stddev = stddev_samp("log_return").over(
        window.rowsBetween(1 - VOLATILITY_WINDOW_BARS, 0)
    )
    volatility = when(
        row_number().over(window) > VOLATILITY_WINDOW_BARS,
        annualise(rolling_stddev, TRADING_DAYS_PER_YEAR),
    )
    return with_log_return(filter_positive_closes(bars)).select(
        *BAR_KEY,
        "close_price",
        trailing_mean("close_price", 50, window).alias("mean_close_50"),
        trailing_mean("close_price", 200, window).alias("mean_close_200"),
        trailing_high("close_price", 252, window).alias("high_close_252"),
        volatility.alias(f"volatility_{VOLATILITY_WINDOW_BARS}"),
    )
