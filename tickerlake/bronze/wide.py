"""Ingest wide-format downloads, which have one group of columns per ticker and whose columns vary by download.

The input is JSON Lines. Each line is a table in the 'split' orientation written by DataFrame libraries, and holds a
full download or a subset of its days:

    {"download_id": 7, "columns": [["ABC", "Open"], ["ABC", "Close"]], "index": ["2026-01-02"], "data": [[1.5, 1.75]]}

Headers are treated as data rather than schema, so one job can ingest any number of downloads with any tickers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    get,
    inline,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from tickerlake.functions.columns import evaluate_once
from tickerlake.functions.dates import timestamp_ntz_literal
from tickerlake.functions.numeric import finite
from tickerlake.operators.skew import repartition_by_row_count
from tickerlake.settings import DEFAULT_WINDOW, LoadWindow
from tickerlake.sources import files, schemas
from tickerlake.sources.tables import ParquetTable

WIDE_DOWNLOADS_SCHEMA = "download_id bigint, columns array<array<string>>, index array<string>, data array<array<string>>"
QUOTES_SCHEMA = {"download_id": "bigint", **schemas.BARS}

_VALUE_COLUMNS = ("open_price", "close_price", "volume")


def land_wide_downloads(
    spark: SparkSession,
    wide_dir: str,
    output_dir: str,
    window: LoadWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Unpivot all wide downloads to long format and overwrite the Parquet output. A truncated line fails the job."""
    files.require_disjoint_paths(spark, wide_dir, output_dir)
    wide_df = spark.read.schema(WIDE_DOWNLOADS_SCHEMA).json(wide_dir, mode="FAILFAST")
    return ParquetTable(spark, output_dir, QUOTES_SCHEMA).overwrite(
        unpivot_quotes(wide_df, window)
    )


def unpivot_quotes(wide_df: DataFrame, window: LoadWindow) -> DataFrame:
    """Return one row per download, ticker in its headers and day in the load window, even if all values are empty.

    Columns may be in any order. Empty, unparseable and infinite values become null, and repeated lines are deduplicated.
    An initial scan counts the quotes. Large inputs are shuffled as one row per line and ticker, with the number of
    partitions based on that count.
    """

    def is_in_window(index: Column) -> Column:
        day = index.cast("timestamp_ntz")
        return (day >= timestamp_ntz_literal(window.start)) & (
            day < timestamp_ntz_literal(window.run_time.date())
        )

    tickers = array_distinct(transform("columns", lambda header: get(header, 0)))
    quotes_per_line = array_size(tickers).cast("bigint") * array_size(
        F.filter("index", is_in_window)
    )
    quote_count = wide_df.agg(F.sum(quotes_per_line)).first()[0] or 0

    rows_in_window = F.filter(
        arrays_zip("index", "data"), lambda row: is_in_window(row["index"])
    )
    series = wide_df.select(
        "download_id",
        rows_in_window["index"].cast("array<timestamp_ntz>").alias("trade_date"),
        inline(evaluate_once(rows_in_window["data"], _extract_series_by_ticker)),
    )
    repartitioned = repartition_by_row_count(
        series, quote_count, "download_id", "ticker"
    )
    quotes = repartitioned.select(
        "download_id", "ticker", inline(arrays_zip("trade_date", *_VALUE_COLUMNS))
    )
    return quotes.groupBy("download_id", "ticker", "trade_date").agg(
        *(F.max(name).alias(name) for name in _VALUE_COLUMNS)
    )


def _extract_series_by_ticker(rows: Column) -> Column:
    """Extract the open, close and volume arrays for each ticker from a line's data rows."""

    def parse_price(cell: Column) -> Column:
        return evaluate_once(cell.try_cast("double"), finite)

    def parse_volume(cell: Column) -> Column:
        # Integer columns with missing values are serialised as floats, e.g. 100.0.
        return cell.try_cast("decimal(38, 0)").try_cast("bigint")

    def extract_measure(
        headers: Column, name: str, parse: Callable[[Column], Column]
    ) -> Column:
        def get_max_value(row: Column, positions: Column) -> Column:
            return array_max(
                transform(positions, lambda position: parse(get(row, position)))
            )

        measure_headers = F.filter(headers, lambda header: header["measure"] == name)
        return evaluate_once(
            measure_headers["place"],
            lambda positions: transform(
                rows, lambda row: get_max_value(row, positions)
            ),
        )

    def build_series(headers: Column) -> Column:
        return struct(
            headers[0]["ticker"].alias("ticker"),
            extract_measure(headers, "open", parse_price).alias("open_price"),
            extract_measure(headers, "close", parse_price).alias("close_price"),
            extract_measure(headers, "volume", parse_volume).alias("volume"),
        )

    return when(
        array_size(rows) > 0, transform(_group_headers_by_ticker(), build_series)
    )


def _group_headers_by_ticker() -> Column:
    """Group a line's headers and their positions into one array per ticker, dropping headers without a ticker."""

    def parse_header(header: Column, position: Column) -> Column:
        ticker = get(header, 0)
        measure = lower(get(header, 1))
        return struct(
            ticker.alias("ticker"), measure.alias("measure"), position.alias("place")
        )

    def split_by_ticker(sorted_headers: Column) -> Column:
        def mark_group_start(header: Column, position: Column) -> Column:
            return when(
                ~header["ticker"].eqNullSafe(
                    get(sorted_headers, position - 1)["ticker"]
                ),
                position,
            )

        def slice_group(start: Column, end: Column) -> Column:
            return F.slice(
                sorted_headers,
                start + 1,
                coalesce(end, array_size(sorted_headers)) - start,
            )

        group_starts = array_compact(transform(sorted_headers, mark_group_start))
        return evaluate_once(
            group_starts,
            lambda starts: transform(
                starts, lambda start, i: slice_group(start, get(starts, i + 1))
            ),
        )

    ticker_headers = F.filter(
        transform("columns", parse_header), lambda header: header["ticker"].isNotNull()
    )
    return evaluate_once(sort_array(ticker_headers), split_by_ticker)
