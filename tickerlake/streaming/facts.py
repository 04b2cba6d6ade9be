"""Streaming jobs that maintain facts and sector totals from price deliveries, where corrections replace old values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    year,
)

from tickerlake.analytics.sectors import filter_traded_bars
from tickerlake.functions.dates import period_start
from tickerlake.functions.numeric import annualise, log_ratio
from tickerlake.gold.metrics import traded_value
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.settings import INITIAL_INVESTMENT, TRADING_DAYS_PER_YEAR
from tickerlake.silver.dimensions import with_company_columns
from tickerlake.silver.dividends import cast_dividends, valid_payments
from tickerlake.silver.prices import with_finite_prices
from tickerlake.silver.yearly import price_endpoint_aggregates, with_shareholder_return
from tickerlake.sources import schemas
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY, Layer
from tickerlake.sources.merge import synchronise, upsert
from tickerlake.sources.tables import (
    BY_TICKER,
    BY_YEAR,
    TRADING_MONTH,
    TRADING_YEAR,
    ParquetTable,
    Partitioning,
)
from tickerlake.sources.workspace import materialize
from tickerlake.streaming.job import StreamJob, build_merge_job

RUNNING_TSR = {
    "ticker": "string",
    "year": "int",
    "ending_date": "timestamp_ntz",
    **schemas.ANNUAL_TSR,
}
SECTOR_DAYS = {
    "sector": "string",
    "trade_date": "timestamp_ntz",
    "ticker_count": "bigint",
    "total_volume": "bigint",
    "traded_value": "double",
}
SECTOR_SUBTOTALS = {
    "partition": "string",
    **SECTOR_DAYS,
    "total_volume": "decimal(38, 0)",
}
MONTH_MOMENTS = {
    "ticker": "string",
    "month_start": "date",
    "first_close": "double",
    "last_close": "double",
    "count": "bigint",
    "mean": "double",
    "squares": "double",
}
RUNNING_VOLATILITY = {
    "ticker": "string",
    "year": "int",
    "return_count": "bigint",
    "volatility": "double",
    "annual_volatility": "double",
}


def annual_tsr(
    deliveries: DataFrame,
    payments: DataFrame,
    output: Layer,
    investment: float = INITIAL_INVESTMENT,
) -> StreamJob:
    """Build a job that maintains the annual TSR fact table from the price and bronze dividend streams.

    The streams are unioned and aggregated to avoid a stream-stream join, so state is a few values per ticker and year.
    """
    table = output.table("annual_tsr", RUNNING_TSR, YEAR_KEY, BY_YEAR)
    events = deliveries.unionByName(
        valid_payments(cast_dividends(payments)), allowMissingColumns=True
    )
    yearly_stats = events.groupBy(
        "ticker", coalesce(year("trade_date"), year("dividend_date")).alias("year")
    ).agg(
        F.max("trade_date").alias("ending_date"),
        *price_endpoint_aggregates(),
        F.sum("dividend_amount").alias("total_dividends"),
    )
    tsr = with_shareholder_return(
        yearly_stats.dropna(subset=["ending_date", "total_dividends"]), investment
    )
    return build_merge_job(tsr, output, table, lambda batch_df: upsert(table, batch_df))


def _get_latest_bars_table(output: Layer, name: str, *values: str) -> ParquetTable:
    schema = {
        column: schemas.DELIVERIES[column]
        for column in (*BAR_KEY, *values, "fetched_at")
    }
    return output.table(name, schema, BAR_KEY, Partitioning(TRADING_MONTH, "ticker"))


def _upsert_latest_bars(bars_table: ParquetTable, deliveries: DataFrame) -> None:
    upsert(
        bars_table,
        with_finite_prices(latest_per_key(deliveries, BAR_KEY, ["fetched_at"])),
        ["fetched_at"],
    )


def sector_turnover(
    deliveries: DataFrame, companies: DataFrame, output: Layer
) -> StreamJob:
    """Build a job that maintains traded value per sector and day.

    Each batch recomputes the subtotals of the affected bar partitions, then rebuilds the totals for its dates from all
    partitions' subtotals. Subtracting replaced values instead would accumulate rounding errors and double-count a
    replayed batch.
    """
    bars_table = _get_latest_bars_table(
        output, "sector_turnover_bars", "close_price", "volume"
    )
    key = ("sector", "trade_date")
    subtotals_table = output.table(
        "sector_subtotals",
        SECTOR_SUBTOTALS,
        ("partition", *key),
        Partitioning(TRADING_YEAR),
    )
    table = output.table("sector_turnover", SECTOR_DAYS, key)

    def merge_batch(batch_df: DataFrame) -> None:
        _upsert_latest_bars(bars_table, batch_df)
        affected_partitions = bars_table.partitions_of(batch_df)
        batch_dates = materialize(batch_df.select("trade_date").distinct())

        def filter_to_batch_dates(df: DataFrame) -> DataFrame:
            # Safe to broadcast: at most one row per calendar day.
            return df.join(broadcast(batch_dates), "trade_date", "left_semi")

        traded_bars = with_company_columns(
            filter_traded_bars(bars_table.read(affected_partitions)),
            companies,
            "sector",
        )
        new_subtotals = traded_bars.groupBy(
            bars_table.partition().alias("partition"), *key
        ).agg(
            F.count("*").alias("ticker_count"),
            F.sum(col("volume").cast(SECTOR_SUBTOTALS["total_volume"])).alias(
                "total_volume"
            ),
            F.sum(traded_value()).alias("traded_value"),
        )
        synchronise(
            subtotals_table,
            new_subtotals,
            lambda df: df.filter(col("partition").isin(affected_partitions)),
        )
        totals = (
            filter_to_batch_dates(subtotals_table.read())
            .groupBy(*key)
            .agg(
                F.sum("ticker_count").alias("ticker_count"),
                F.sum("total_volume").try_cast("bigint").alias("total_volume"),
                F.sum("traded_value").alias("traded_value"),
            )
        )
        synchronise(table, totals, filter_to_batch_dates)

    return build_merge_job(deliveries, output, table, merge_batch)


def yearly_volatility(deliveries: DataFrame, output: Layer) -> StreamJob:
    """Build a job that maintains volatility per ticker and year, including the current year.

    Each batch rereads only the affected bar partitions and upserts their monthly moments. All years of its tickers are
    then recomputed from the moments, so a late bar updates the next bar's return even across a year boundary.
    """
    bars_table = _get_latest_bars_table(output, "yearly_volatility_bars", "close_price")
    moments_table = output.table(
        "yearly_volatility_months", MONTH_MOMENTS, ("ticker", "month_start"), BY_TICKER
    )
    table = output.table("yearly_volatility", RUNNING_VOLATILITY, YEAR_KEY, BY_TICKER)

    def merge_batch(batch_df: DataFrame) -> None:
        _upsert_latest_bars(bars_table, batch_df)
        batch_tickers = materialize(batch_df.select("ticker").distinct())
        ticker_lookup = broadcast_if_small(batch_tickers)

        def filter_to_batch_tickers(df: DataFrame) -> DataFrame:
            return df.join(ticker_lookup, "ticker", "left_semi")

        upsert(
            moments_table,
            _compute_monthly_moments(
                filter_to_batch_tickers(
                    bars_table.read(bars_table.partitions_of(batch_df))
                )
            ),
        )
        yearly_stats = _pool_moments_by_year(
            filter_to_batch_tickers(
                moments_table.read(moments_table.partitions_of(batch_tickers))
            )
        )
        synchronise(
            table,
            yearly_stats,
            filter_to_batch_tickers,
            table.partitions_of(batch_tickers),
        )

    return build_merge_job(deliveries, output, table, merge_batch)


def _compute_monthly_moments(bars: DataFrame) -> DataFrame:
    """Compute each ticker-month's first and last close and its log returns' count, mean and sum of squared deviations."""
    month_window = Window.partitionBy("ticker", "month_start").orderBy("trade_date")
    return (
        bars.withColumn("month_start", period_start("trade_date", "month"))
        .withColumn(
            "log_return",
            log_ratio("close_price", lag("close_price").over(month_window)),
        )
        .groupBy("ticker", "month_start")
        .agg(
            min_by("close_price", "trade_date").alias("first_close"),
            max_by("close_price", "trade_date").alias("last_close"),
            F.count("log_return").alias("count"),
            avg("log_return").alias("mean"),
            (var_pop("log_return") * F.count("log_return")).alias("squares"),
        )
    )


def _pool_moments_by_year(monthly_moments: DataFrame) -> DataFrame:
    """Compute yearly volatility by pooling each ticker's monthly moments with its returns across month boundaries."""
    previous_close = lag("last_close").over(
        Window.partitionBy("ticker").orderBy("month_start")
    )
    boundary_moments = struct(
        lit(1).cast("bigint").alias("count"),
        col("entry_return").alias("mean"),
        lit(0.0).alias("squares"),
    )
    partial_moments = (
        monthly_moments.withColumns(
            {
                "year": year("month_start"),
                "entry_return": log_ratio("first_close", previous_close),
            }
        )
        .select(
            *YEAR_KEY,
            inline(array(struct("count", "mean", "squares"), boundary_moments)),
        )
        .dropna(subset="mean")
    )
    count = col("count")
    year_window = Window.partitionBy(*YEAR_KEY)
    year_mean = F.sum(count * col("mean")).over(year_window) / F.sum(count).over(
        year_window
    )
    recentred_moments = partial_moments.withColumn(
        "squares", col("squares") + count * (col("mean") - year_mean) ** 2
    )
    volatility = sqrt(try_divide(F.sum("squares"), F.sum(count) - 1))
    return recentred_moments.groupBy(*YEAR_KEY).agg(
        F.sum(count).alias("return_count"),
        volatility.alias("volatility"),
        annualise(volatility, TRADING_DAYS_PER_YEAR).alias("annual_volatility"),
    )
