"""Entry points that run each streaming job until all available files in `data_dir` are processed.

Calling again with the same `output_root` resumes from the checkpoint, whether the last run finished or was interrupted.
`files_per_batch` limits the files per micro-batch, not the total number processed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerlake.settings import DEFAULT_WINDOW, INITIAL_INVESTMENT, LATE_AFTER_DAYS
from tickerlake.silver.dimensions import read_companies
from tickerlake.sources.inputs import DIVIDEND_PAYMENTS, PRICE_DOWNLOADS, STOCK_BARS
from tickerlake.sources.layers import BronzeLayer, Layer
from tickerlake.streaming import facts, prices


def _read_delivery_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    BronzeLayer(spark, data_dir).require_settled()
    return STOCK_BARS.stream(spark, data_dir, files_per_batch)


def stream_price_landing(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    start: date = DEFAULT_WINDOW.start,
) -> DataFrame:
    """Upsert new downloads into the bronze price table, handling overlaps and restatements."""
    downloads = PRICE_DOWNLOADS.stream(spark, data_dir, files_per_batch)
    job = prices.price_landing(
        downloads, BronzeLayer.for_output(spark, output_root, data_dir), start
    )
    return job.catch_up().drop("download_id")


def stream_sector_turnover(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update daily traded value per sector, applying corrections to earlier bars."""
    deliveries = _read_delivery_stream(spark, data_dir, files_per_batch)
    output = Layer.for_output(spark, output_root, data_dir)
    return facts.sector_turnover(
        deliveries, read_companies(spark, data_dir), output
    ).catch_up()


def stream_yearly_volatility(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update volatility per ticker and year, handling late and corrected bars."""
    deliveries = _read_delivery_stream(spark, data_dir, files_per_batch)
    return facts.yearly_volatility(
        deliveries, Layer.for_output(spark, output_root, data_dir)
    ).catch_up()


def stream_annual_tsr(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    investment: float = INITIAL_INVESTMENT,
) -> DataFrame:
    """Incrementally update annual total shareholder return from the price and dividend streams."""
    deliveries = _read_delivery_stream(spark, data_dir, files_per_batch)
    payments = DIVIDEND_PAYMENTS.stream(spark, data_dir, files_per_batch)
    output = Layer.for_output(spark, output_root, data_dir)
    return facts.annual_tsr(deliveries, payments, output, investment).catch_up()


def stream_price_move_alerts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    rise: float = prices.RISE_RATIO,
    fall: float = prices.FALL_RATIO,
) -> DataFrame:
    """Emit alerts for large intraday price moves, deduplicated across repeated fetches of the same bar."""
    deliveries = _read_delivery_stream(spark, data_dir, files_per_batch)
    return prices.build_move_alerts_job(
        deliveries, Layer.for_output(spark, output_root, data_dir), rise, fall
    ).catch_up()


def stream_fetch_monitor(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Track hourly counts of missing closes and late deliveries in the price feed."""
    deliveries = _read_delivery_stream(spark, data_dir, files_per_batch)
    return prices.build_fetch_monitor_job(
        deliveries, Layer.for_output(spark, output_root, data_dir), late_after_days
    ).catch_up()
