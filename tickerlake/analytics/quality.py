"""Data quality checks for prices and referential integrity. They report problems without modifying the data."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tickerlake.functions.columns import before
from tickerlake.operators.ordering import build_ordered_groups
from tickerlake.silver.dimensions import summarize_symbol_coverage
from tickerlake.silver.prices import (
    SkewSplit,
    get_latest_bars,
    delivery_window,
    filter_positive_closes,
    ticker_window,
    with_finite_prices,
    with_previous_close,
)
from tickerlake.sources.layers import BAR_KEY

SPIKE_FACTOR = 3.0
JUMP_FACTOR = 2.0

# A bar's value columns, keyed by their aliases in the revisions output.
_VALUE_COLUMNS = {"open": "open_price", "close": "close_price", "volume": "volume"}
_LAG_COLUMNS = {"previous_fetched_at": "fetched_at", "old": "new"}

# Maps each check to the row count columns of the table that has the symbol and the table that is missing it.
_ORPHAN_CHECKS = {
    "prices_without_company": ("price_rows", "company_rows"),
    "dividends_without_company": ("dividend_rows", "company_rows"),
    "dividends_without_prices": ("dividend_rows", "price_rows"),
    "company_without_prices": ("company_rows", "price_rows"),
}


def audit_price_quality(deliveries: DataFrame) -> DataFrame:
    """Count each ticker's raw rows and its bars with missing or implausible values."""
    close = when(col("close_price") > 0, col("close_price"))
    previous_close = col("previous_close")
    bars = get_latest_bars(deliveries).withColumn(
        "previous_close", last(close, True).over(before(ticker_window()))
    )
    quality_metrics = bars.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        count_if(col("close_price").isNull()).alias("missing_closes"),
        count_if(col("close_price") <= 0).alias("non_positive_closes"),
        count_if(col("open_price").isNull() | (col("open_price") <= 0)).alias(
            "bad_opens"
        ),
        count_if(col("volume").isNull()).alias("missing_volumes"),
        count_if(
            (close > previous_close * JUMP_FACTOR)
            | (close < previous_close / JUMP_FACTOR)
        ).alias("jumps"),
        F.max(when(close.isNotNull(), col("trade_date"))).alias("last_priced_date"),
    )
    return (
        deliveries.groupBy("ticker")
        .agg(count("*").alias("raw_rows"))
        .join(quality_metrics, "ticker")
    )


def find_orphan_symbols(
    prices: DataFrame, dividends: DataFrame, companies: DataFrame
) -> DataFrame:
    """Find symbols that an inner join between two of the tables would drop, with the number of affected rows."""
    checks = (
        struct(
            lit(problem).alias("problem"),
            when(col(missing_col).isNull(), col(present_col)).alias("row_count"),
        )
        for problem, (present_col, missing_col) in _ORPHAN_CHECKS.items()
    )
    coverage = summarize_symbol_coverage(prices, dividends, companies)
    return coverage.select("symbol", inline(array(*checks))).dropna(subset="row_count")


def find_revisions(deliveries: SkewSplit) -> DataFrame:
    """Find fetches that changed a previously delivered bar, with the old and new values."""
    values = struct(*(col(name).alias(alias) for alias, name in _VALUE_COLUMNS.items()))
    regular_fetches, skewed_fetches = (
        with_finite_prices(df).select(*BAR_KEY, "fetched_at", values.alias("new"))
        for df in (deliveries.ordinary, deliveries.often_fetched)
    )
    fetch_pairs = _with_previous_fetch(regular_fetches).unionByName(
        _with_previous_fetch_skewed(skewed_fetches)
    )
    old_new_cols = (
        col(f"{side}.{alias}").alias(f"{side}_{alias}")
        for alias in _VALUE_COLUMNS
        for side in ("old", "new")
    )
    revisions = fetch_pairs.filter(col("old") != col("new"))
    return revisions.select(
        *BAR_KEY, "fetched_at", "previous_fetched_at", *old_new_cols
    )


def _with_previous_fetch(fetches: DataFrame) -> DataFrame:
    """Add the previous fetch of the same bar. Duplicate rows compare equal, so no deduplication is needed first."""
    is_same_bar = lag("trade_date").over(delivery_window()) == col("trade_date")
    lagged_cols = {
        name: when(is_same_bar, lag(source).over(delivery_window()))
        for name, source in _LAG_COLUMNS.items()
    }
    return fetches.withColumns(lagged_cols)


def _with_previous_fetch_skewed(fetches: DataFrame) -> DataFrame:
    """Add the previous fetch for skewed tickers with unbounded fetches per bar, filtering out unrevised bars first."""

    def has_multiple_values(alias: str) -> Column:
        value = col(f"new.{alias}")
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    is_revised = reduce(operator.or_, map(has_multiple_values, _VALUE_COLUMNS))
    revised_bars = (
        fetches.groupBy(*BAR_KEY)
        .agg(is_revised.alias("is_revised"))
        .filter("is_revised")
    )
    versions = fetches.join(revised_bars, list(BAR_KEY), "left_semi").distinct()
    return (
        build_ordered_groups(versions, BAR_KEY, ["fetched_at"])
        .with_previous(_LAG_COLUMNS)
        .rows()
    )


def find_price_spikes(bars: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find closes over `factor` times above or below both neighbours, with the neighbours' geometric mean as a repair.

    A level shift such as a stock split differs from only one neighbour and is not reported.
    """
    neighbour_cols = "previous_close", "next_close"
    close = col("close_price")
    return (
        with_previous_close(filter_positive_closes(bars))
        .withColumn("next_close", lead(close).over(ticker_window()))
        .dropna(subset=list(neighbour_cols))
        .filter(
            (close > greatest(*neighbour_cols) * factor)
            | (close < least(*neighbour_cols) / factor)
        )
        .select(
            *BAR_KEY,
            close,
            *neighbour_cols,
            (sqrt("previous_close") * sqrt("next_close")).alias("repaired_close"),
        )
    )


def find_price_gaps(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Find ranges of trading `days` missing between a ticker's consecutive positive closes."""
    date_window = Window.orderBy("trade_date")
    days = days.withColumns(
        {
            "day_before": lag("trade_date").over(date_window),
            "day_after": lead("trade_date").over(date_window),
        }
    )
    gaps = (
        filter_positive_closes(bars)
        .join(broadcast(days), "trade_date")
        .select(
            "ticker",
            lag("day_after").over(ticker_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_index") - lag("day_index").over(ticker_window()) - 1)
            .cast("bigint")
            .alias("missing_days"),
        )
    )
    return gaps.filter(col("missing_days") > 0)
