"""Approximate sector metrics from sketches whose size is fixed regardless of a sector's row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
    year,
)

from tickerlake.functions.dates import period_start
from tickerlake.silver.dimensions import with_company_columns

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Limits a quantile's relative rank error to 1/2,000.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give a standard error of 0.8% on distinct counts.
REGISTER_BITS = 14

ACTIVITY_SKETCH_SCHEMA = {
    "sector": "string",
    "month_start": "date",
    "tickers": "binary",
}


def estimate_return_quantiles(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate the tail quantiles and median of daily log returns per sector and year, with an exact row count."""
    estimates = percentile_approx(
        "log_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_company_columns(returns, companies, "sector")
        .groupBy("sector", year("trade_date").alias("year"))
        .agg(
            count("*").alias("return_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def build_activity_sketches(deliveries: DataFrame, companies: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch per sector and month of tickers with positive volume in any delivery."""
    month_start = period_start("trade_date", "month").alias("month_start")
    active_tickers = (
        deliveries.filter(col("volume") > 0).select("ticker", month_start).distinct()
    )
    # Hash the ticker first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ticker"), REGISTER_BITS).alias("tickers")
    return (
        with_company_columns(active_tickers, companies, "sector")
        .groupBy("sector", "month_start")
        .agg(sketch)
    )


def estimate_active_tickers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active tickers per sector by month and by year, using only the monthly sketches."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start("month_start", grain).alias("period_start"),
        )
        for grain in ("month", "year")
    )
    return (
        sketches.select("sector", "tickers", inline(array(*periods)))
        .groupBy("sector", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("tickers")).alias("active_tickers"))
    )
