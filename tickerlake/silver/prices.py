"""Daily bars and their returns.

Bronze stores *deliveries*: the same bar can be fetched any number of times, and a benchmark included in every fetch
can heavily skew the table. A *bar* is the latest delivery for a ticker and date. After deduplication, each ticker has
at most one row per calendar day, which bounds the size of windows partitioned by ticker.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by

from tickerlake.functions.numeric import finite, log_ratio
from tickerlake.operators.skew import repartition_by_row_count, is_hot_key
from tickerlake.sources import schemas
from tickerlake.sources.inputs import STOCK_BARS
from tickerlake.sources.layers import BAR_KEY
from tickerlake.sources.tables import get_bucket_count

# About 16 MB of rows, a fraction of what a task normally sorts.
MAX_DELIVERIES_PER_WINDOW = 250_000

_VALUE_COLUMNS = ("open_price", "close_price", "volume")


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date, spanning year boundaries and gaps."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def delivery_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date, then fetch time."""
    return Window.partitionBy("ticker").orderBy("trade_date", "fetched_at")


def with_finite_prices(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite(name) for name in ("open_price", "close_price")}
    )


def _select_latest_bars(flagged: DataFrame) -> DataFrame:
    return with_finite_prices(flagged.filter("is_newest")).select(*schemas.BARS)


@dataclass(frozen=True)
class SkewSplit:
    """Deliveries split into tickers that fit in a single task (`ordinary`) and hot tickers (`often_fetched`)."""

    ordinary: DataFrame
    often_fetched: DataFrame
    row_count: int

    def bars(self) -> DataFrame:
        """Return the latest delivery per ticker and date, even if it has nulls where an earlier one had values."""
        return _select_latest_bars(self._marked())

    @contextmanager
    def sorted_out(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the latest bars and the superseded or duplicate deliveries, sharing one cached shuffle result.

        The second DataFrame has one row per fetch of a bar, with the number of discarded copies in `row_count`.
        The cache is released when the context exits.
        """
        count_expr = count("*").alias("row_count")
        latest = self.often_fetched.groupBy(*BAR_KEY).agg(
            F.max("fetched_at").alias("newest")
        )
        fetch_counts = (
            self.often_fetched.groupBy(*schemas.DELIVERIES)
            .agg(count_expr)
            .join(latest, list(BAR_KEY))
        )
        unused_count = col("row_count") - (col("fetched_at") == col("newest")).cast(
            "int"
        )
        hot_unused = fetch_counts.select(
            *schemas.DELIVERIES, unused_count.alias("row_count")
        ).filter("row_count > 0")
        flagged = self._marked().persist()
        try:
            ordinary_unused = (
                flagged.filter(~col("is_newest"))
                .groupBy(*schemas.DELIVERIES)
                .agg(count_expr)
            )
            yield _select_latest_bars(flagged), ordinary_unused.unionByName(
                hot_unused.sortWithinPartitions(*BAR_KEY)
            )
        finally:
            flagged.unpersist()

    def _marked(self) -> DataFrame:
        """Flag the latest delivery per ticker and date with `is_newest`. Hot tickers keep only their latest rows.

        Only hot tickers are pre-aggregated before the shuffle by ticker. The rest have few duplicates and are
        deduplicated afterwards, reusing the sort that `ticker_window` requires. This avoids a second shuffle for most
        of the table.
        """
        latest_exprs = (
            max_by(name, "fetched_at").alias(name)
            for name in (*_VALUE_COLUMNS, "fetched_at")
        )
        combined = self.ordinary.unionByName(
            self.often_fetched.groupBy(*BAR_KEY).agg(*latest_exprs)
        )
        bucket_count = get_bucket_count(combined.sparkSession)
        by_ticker = repartition_by_row_count(
            combined, self.row_count, "ticker", multiple_of=bucket_count
        )
        is_newest = (
            ~lead("trade_date").over(delivery_window()).eqNullSafe(col("trade_date"))
        )
        return by_ticker.withColumn("is_newest", is_newest)


def split_skewed_deliveries(
    deliveries: DataFrame, max_rows: int = MAX_DELIVERIES_PER_WINDOW
) -> SkewSplit:
    """Split off hot tickers with more than `max_rows` deliveries. Costs one scan of the ticker column."""
    is_hot = is_hot_key(deliveries, "ticker", max_rows)
    return SkewSplit(
        deliveries.filter(~is_hot), deliveries.filter(is_hot), deliveries.count()
    )


def get_latest_bars(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries to the latest bar per ticker and date.

    The result is partitioned by ticker and sorted by date, so per-ticker windows and aggregations need no shuffle.
    """
    return split_skewed_deliveries(deliveries).bars()


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bars(STOCK_BARS.read(spark, data_dir))


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Return the bars with a positive close price."""
    return bars.filter(col("close_price") > 0)


def with_previous_close(bars: DataFrame) -> DataFrame:
    return bars.withColumn("previous_close", lag("close_price").over(ticker_window()))


def with_log_return(bars: DataFrame) -> DataFrame:
    """Add the log return since the previous bar. It is null if the current or previous close is missing."""
    return bars.withColumn(
        "log_return", log_ratio("close_price", lag("close_price").over(ticker_window()))
    )


def compute_bar_returns(bars: DataFrame) -> DataFrame:
    """Return the close price and log return for every bar."""
    return with_log_return(bars).select(*BAR_KEY, "close_price", "log_return")


def log_returns(bars: DataFrame) -> DataFrame:
    """Compute log returns and drop the bars that have none."""
    return compute_bar_returns(bars).dropna(subset="log_return")


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_returns(read_bars(spark, data_dir))


def compute_simple_returns(bars: DataFrame) -> DataFrame:
    """Compute simple returns between each ticker's consecutive positive closes, regardless of date gaps."""
    simple_return = col("close_price") / col("previous_close") - 1
    return (
        with_previous_close(filter_positive_closes(bars))
        .dropna(subset="previous_close")
        .select(*BAR_KEY, simple_return.alias("gain"))
    )
