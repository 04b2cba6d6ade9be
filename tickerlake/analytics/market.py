"""Daily market analytics: top movers, breadth, volume spikes and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    row_number,
    sort_array,
    when,
)

from tickerlake.functions.trailing import trailing_high, trailing_low
from tickerlake.gold.metrics import with_daily_metrics
from tickerlake.operators.ranking import top_per_group
from tickerlake.settings import TOP_N, TRADING_DAYS_PER_YEAR
from tickerlake.silver.dimensions import with_calendar_parts
from tickerlake.silver.prices import filter_positive_closes, ticker_window
from tickerlake.sources.layers import BAR_KEY

VOLUME_SPIKE_FACTOR = 4.0
VOLUME_WINDOW_BARS = 20
SEASONS = ("weekday", "month", "quarter")


def get_top_movers(bars: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close change."""
    ratio = col("daily_stockprice_change")
    moves = (
        with_daily_metrics(filter_positive_closes(bars).filter(col("open_price") > 0))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "gainer").otherwise("loser"))
    )
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    movers = top_per_group(
        moves, ["trade_date", "direction"], [sort_key, "ticker"], top_n
    )
    return movers.select(
        "trade_date", "direction", "place", "ticker", ratio, "daily_transaction"
    )


def compute_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, new 52-week highs and lows, and the advance-decline line."""
    close = col("close_price")
    window = ticker_window()
    closes_with_history = filter_positive_closes(bars).select(
        "trade_date",
        close,
        F.lag(close).over(window).alias("previous"),
        trailing_high(close, TRADING_DAYS_PER_YEAR, window, skip=1).alias("high"),
        trailing_low(close, TRADING_DAYS_PER_YEAR, window, skip=1).alias("low"),
    )
    daily_counts = closes_with_history.groupBy("trade_date").agg(
        count_if(close > col("previous")).alias("advancers"),
        count_if(close < col("previous")).alias("decliners"),
        count_if(close == col("previous")).alias("unchanged"),
        count_if(close > col("high")).alias("new_highs"),
        count_if(close < col("low")).alias("new_lows"),
    )
    # An unpartitioned window is safe here: one row per calendar day fits in a single task.
    cumulative_net_advances = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("trade_date")
    )
    return daily_counts.withColumn("advance_decline_line", cumulative_net_advances)


def volume_spikes(bars: DataFrame, factor: float = VOLUME_SPIKE_FACTOR) -> DataFrame:
    """Find bars whose volume exceeds `factor` times the median of the ticker's previous 20 positive-volume bars."""
    volume, window = col("volume"), ticker_window()
    previous_volumes = array(
        *(F.lag(volume, lag + 1).over(window) for lag in range(VOLUME_WINDOW_BARS))
    )
    min_volume = F.min(volume).over(window.rowsBetween(-VOLUME_WINDOW_BARS, -1))
    # The minimum is a lower bound on the median, so checking it first avoids the array sort for most rows.
    is_candidate = (row_number().over(window) > VOLUME_WINDOW_BARS) & (
        volume > min_volume * factor
    )
    sorted_volumes = sort_array("earlier")
    median = (
        sorted_volumes[(VOLUME_WINDOW_BARS - 1) // 2].cast("double")
        + sorted_volumes[VOLUME_WINDOW_BARS // 2]
    ) / 2
    return (
        bars.filter(volume > 0)
        .withColumns({"earlier": previous_volumes, "is_candidate": is_candidate})
        .filter(when(col("is_candidate"), volume > median * factor))
        .select(
            *BAR_KEY,
            volume,
            median.alias("usual_volume"),
            (volume / median).alias("volume_ratio")
        )
    )


def compute_seasonality(returns: DataFrame) -> DataFrame:
    """Aggregate daily log returns by weekday, month and quarter across all tickers and years."""
    log_return = col("log_return")
    measures = {
        "mean_return": log_return,
        "mean_move": F.abs(log_return),
        "rising_share": (log_return > 0).cast("int"),
    }
    daily_totals = returns.groupBy("trade_date").agg(
        count("*").alias("returns"),
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    unpivoted = with_calendar_parts(daily_totals).unpivot(
        ["returns", *measures], SEASONS, "calendar_part", "part_number"
    )
    return unpivoted.groupBy("calendar_part", "part_number").agg(
        F.sum("returns").alias("return_count"),
        *((F.sum(name) / F.sum("returns")).alias(name) for name in measures)
    )
