"""Extract daily bars from wide multi-ticker downloads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, to_json, when

from tickerlake.bronze import rejects
from tickerlake.functions.dates import timestamp_ntz_literal
from tickerlake.functions.numeric import finite
from tickerlake.operators import skew
from tickerlake.operators.latest import latest_per_key
from tickerlake.settings import LoadWindow
from tickerlake.sources.inputs import PRICE_DOWNLOADS
from tickerlake.sources.tables import get_bucket_count

# Deduplication order: when downloads contain the same bar, keep the one that sorts highest on these columns.
DOWNLOAD_ORDER = ("fetched_at", "download_id")

# Hot key threshold: tickers with more quotes are deduplicated before repartitioning by ticker, to limit skew.
MAX_QUOTES_PER_TICKER = 250_000


def explode_quotes(downloads: DataFrame) -> DataFrame:
    """Return one row per quote with a non-null ticker, including its download metadata and array `position`."""
    quotes = downloads.select(
        "trade_date", *DOWNLOAD_ORDER, posexplode("quotes").alias("position", "quote")
    )
    return quotes.select(
        "quote.ticker",
        "trade_date",
        finite("quote.open_price").alias("open_price"),
        finite("quote.close_price").alias("close_price"),
        "quote.volume",
        *DOWNLOAD_ORDER,
        "position",
    ).filter(col("ticker").isNotNull())


def get_latest_quotes(
    downloads: DataFrame, start: date, by_ticker: bool = False
) -> DataFrame:
    """Return the latest quote per ticker and day from `start` onwards, with its download metadata.

    The latest quote is kept even if its values are null, because that is how a feed retracts a price.
    With `by_ticker`, large inputs are partitioned like the price fact table to avoid a second shuffle on write.
    """
    candidates = explode_quotes(
        downloads.filter(col("trade_date") >= timestamp_ntz_literal(start))
    )
    return _deduplicate_quotes(
        _repartition_by_ticker(candidates) if by_ticker else candidates
    ).drop("position")


def _deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    return latest_per_key(
        quotes, ["ticker", "trade_date"], [*DOWNLOAD_ORDER, "position"]
    )


def _repartition_by_ticker(quotes: DataFrame) -> DataFrame:
    row_count = quotes.count()
    if row_count <= skew.ROWS_PER_TASK:
        return quotes
    is_hot_ticker = skew.is_hot_key(quotes, "ticker", MAX_QUOTES_PER_TICKER)
    reduced_quotes = quotes.filter(~is_hot_ticker).unionByName(
        _deduplicate_quotes(quotes.filter(is_hot_ticker))
    )
    return skew.repartition_by_row_count(
        reduced_quotes,
        row_count,
        "ticker",
        multiple_of=get_bucket_count(quotes.sparkSession),
    )


def extract_landed_bars(
    downloads: DataFrame, window: LoadWindow, by_ticker: bool = False
) -> DataFrame:
    """Return the latest quote per ticker and day in the load window, excluding the incomplete run date."""
    completed_day_downloads = downloads.filter(
        col("trade_date") < timestamp_ntz_literal(window.run_time.date())
    )
    return get_latest_quotes(completed_day_downloads, window.start, by_ticker)


def unusable_quotes(downloads: DataFrame) -> DataFrame:
    """Build quarantine rows for failed downloads and quotes with a null ticker."""
    quotes = col("quotes")
    null_ticker_quotes = rejects.reject_elements(
        quotes, "no_ticker", lambda quote, _: quote["ticker"].isNull(), to_json
    )
    rejections = when(
        quotes.isNull(), rejects.reject_row(rejects.FAILED_FETCH)
    ).otherwise(null_ticker_quotes)
    return rejects.build_quarantine_rows(downloads, PRICE_DOWNLOADS, rejections)
