"""Extract dividend payments from fetched histories."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    inline,
    least,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from tickerlake.bronze import rejects
from tickerlake.functions.dates import timestamp_ntz_literal, as_date, format_iso_date
from tickerlake.functions.numeric import finite
from tickerlake.operators.latest import latest_per_key
from tickerlake.settings import EXCHANGE_TIME_ZONE, LoadWindow
from tickerlake.sources import files
from tickerlake.sources.inputs import DIVIDEND_HISTORIES, DIVIDEND_REFETCHES


def _is_valid_payment(payment: Column) -> Column:
    return payment["paid_at"].isNotNull() & finite(payment["amount"]).isNotNull()


def _to_utc(exchange_time: date) -> Column:
    return convert_timezone(
        lit(EXCHANGE_TIME_ZONE), lit("UTC"), timestamp_ntz_literal(exchange_time)
    )


def _to_exchange_date(utc_time: Column | str) -> Column:
    return as_date(convert_timezone(lit("UTC"), lit(EXCHANGE_TIME_ZONE), utc_time))


def read_all_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial fetches and any refetches in `data_dir`, flagging refetches with `is_refetch`."""
    histories = DIVIDEND_HISTORIES.read(spark, data_dir).withColumn(
        "is_refetch", lit(False)
    )
    if not files.exists(spark, DIVIDEND_REFETCHES.path(spark, data_dir)):
        return histories
    return histories.unionByName(
        DIVIDEND_REFETCHES.read(spark, data_dir).withColumn("is_refetch", lit(True))
    )


def _get_latest_histories(histories: DataFrame, window: LoadWindow) -> DataFrame:
    """Return each symbol's latest non-null history, even if empty, keeping only valid payments in the load window.

    Ties on fetch time are broken in favour of refetches, then by the highest `history_id`.
    """
    start_utc = _to_utc(window.start)
    end_utc = _to_utc(window.run_time)
    # Histories span decades, so filter them to the load window before the shuffle.
    window_payments = F.filter(
        "payments",
        lambda payment: _is_valid_payment(payment)
        & payment["paid_at"].between(start_utc, end_utc),
    )
    successful_fetches = histories.filter(col("payments").isNotNull()).withColumn(
        "payments", window_payments
    )
    order_columns = [
        name
        for name in ("fetched_at", "is_refetch", "history_id")
        if name in histories.columns
    ]
    return latest_per_key(successful_fetches, ["symbol"], order_columns)


def extract_landed_payments(histories: DataFrame, window: LoadWindow) -> DataFrame:
    """Extract the load window's payments from each symbol's latest successful fetch, with exchange-local dates."""
    payments = _get_latest_histories(histories, window).select(
        "symbol", inline("payments")
    )
    dividend_date = format_iso_date(_to_exchange_date("paid_at")).alias("dividend_date")
    return payments.select(
        "symbol", dividend_date, col("amount").alias("dividend_amount")
    )


def get_finalised_histories(histories: DataFrame, window: LoadWindow) -> DataFrame:
    """Return the finalised date range [`since`, `until`) and its `payments` for each fetched `symbol`.

    A history is complete only for days that had ended by both its fetch time and the run time. For later days, a
    listed payment is only an announcement, and an unlisted one may still have been paid.
    """

    def to_dividend_struct(payment: Column) -> Column:
        dividend_date = _to_exchange_date(payment["paid_at"]).alias("dividend_date")
        return struct(dividend_date, payment["amount"].alias("dividend_amount"))

    cutoff_date = _to_exchange_date(least("fetched_at", _to_utc(window.run_time)))
    payments = F.filter(
        transform("payments", to_dividend_struct),
        lambda payment: payment["dividend_date"] < cutoff_date,
    )
    date_bounds = lit(window.start).alias("since"), cutoff_date.alias("until")
    return _get_latest_histories(histories, window).select(
        "symbol", *date_bounds, payments.alias("payments")
    )


def unusable_payments(histories: DataFrame) -> DataFrame:
    """Build quarantine rows for failed fetches and payments that lack a timestamp or a finite amount."""
    payments = col("payments")
    invalid_payments = rejects.reject_elements(
        payments, "bad_payment", lambda payment, _: ~_is_valid_payment(payment), to_json
    )
    rejections = when(
        payments.isNull(), rejects.reject_row(rejects.FAILED_FETCH)
    ).otherwise(invalid_payments)
    return rejects.build_quarantine_rows(histories, DIVIDEND_HISTORIES, rejections)
