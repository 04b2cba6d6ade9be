"""Streaming jobs for bronze price ingestion, price move alerts and feed monitoring."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    when,
    window,
)

from tickerlake.bronze.prices import DOWNLOAD_ORDER, get_latest_quotes
from tickerlake.functions.dates import as_date
from tickerlake.functions.numeric import finite
from tickerlake.gold.metrics import with_daily_metrics
from tickerlake.settings import DEFAULT_WINDOW, LATE_AFTER_DAYS
from tickerlake.silver.prices import filter_positive_closes, with_finite_prices
from tickerlake.sources import files
from tickerlake.sources.layers import BAR_KEY, BronzeLayer, Layer
from tickerlake.sources.merge import upsert
from tickerlake.streaming.job import StreamJob, build_merge_job, get_checkpoint_location

RISE_RATIO = 1.1
FALL_RATIO = 0.9

HOURLY_FETCH_METRICS = {
    "window_start": "timestamp_ntz",
    "row_count": "bigint",
    "missing_closes": "bigint",
    "late_rows": "bigint",
    "max_delay_days": "int",
}


def price_landing(
    downloads: DataFrame, output: BronzeLayer, start: date = DEFAULT_WINDOW.start
) -> StreamJob:
    """Build a job that upserts bronze prices, versioned by download so that stale data cannot overwrite newer bars."""
    table = output.prices

    def merge_batch(batch_df: DataFrame) -> None:
        upsert(table, get_latest_quotes(batch_df, start), DOWNLOAD_ORDER)

    return build_merge_job(downloads, output, table, merge_batch)


def build_move_alerts_job(
    deliveries: DataFrame,
    output: Layer,
    rise_ratio: float = RISE_RATIO,
    fall_ratio: float = FALL_RATIO,
) -> StreamJob:
    """Build a job that appends one alert per bar and direction when the close-to-open ratio first reaches a threshold.

    The deduplication state holds only alerts, not all bars, and Spark's file sink commits each batch exactly once.
    """
    ratio = col("daily_stockprice_change")
    direction = explode(
        array(when(ratio >= rise_ratio, "up"), when(ratio <= fall_ratio, "down"))
    )
    alerts = (
        with_daily_metrics(
            filter_positive_closes(with_finite_prices(deliveries)).filter(
                col("open_price") > 0
            )
        )
        .select(*BAR_KEY, direction.alias("direction"), "fetched_at", ratio)
        .dropna(subset="direction")
        .dropDuplicates([*BAR_KEY, "direction"])
    )
    name = "price_move_alerts"
    path = files.join(output.root, name)
    writer = alerts.writeStream.format("parquet").options(
        path=path, checkpointLocation=get_checkpoint_location(output, name)
    )
    return StreamJob(
        writer, lambda: output.spark.read.schema(alerts.schema).parquet(path)
    )


def build_fetch_monitor_job(
    deliveries: DataFrame, output: Layer, late_after_days: int = LATE_AFTER_DAYS
) -> StreamJob:
    """Build a job that counts rows, missing closes and late deliveries per fetch hour. State is one row per hour."""
    table = output.table("fetch_hours", HOURLY_FETCH_METRICS, ("window_start",))
    delay_days = datediff(as_date("fetched_at"), as_date("trade_date"))
    windowed_metrics = deliveries.groupBy(window("fetched_at", "1 hour")).agg(
        count("*").alias("row_count"),
        count_if(finite("close_price").isNull()).alias("missing_closes"),
        count_if(delay_days > late_after_days).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    hourly_metrics = windowed_metrics.withColumn("window_start", col("window.start"))
    return build_merge_job(
        hourly_metrics, output, table, lambda batch_df: upsert(table, batch_df)
    )
