"""Read-only data quality audits of the source feeds and their impact on published metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    first,
    lag,
    lit,
    lower,
    make_date,
    min_by,
    percentile,
    struct,
    trim,
    when,
    year,
)

from tickerlake.functions.dates import as_date
from tickerlake.settings import LATE_AFTER_DAYS
from tickerlake.silver.dividends import (
    aggregate_positive_daily_payments,
    cast_dividends,
)
from tickerlake.silver.yearly import annual_tsr, compute_price_endpoints
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY

# A gap above this multiple of the median payment interval is closer to two intervals than to one.
OVERDUE_FACTOR = 1.5
MIN_INTERVALS = 4


def find_download_conflicts(quotes: DataFrame) -> DataFrame:
    """Return bars whose quotes have conflicting or partly null closes. Ingestion silently keeps the latest quote."""
    quote_stats = quotes.groupBy(*BAR_KEY).agg(
        count("*").alias("quote_count"),
        count_if(col("close_price").isNull()).alias("missing_closes"),
        F.min("close_price").alias("lowest_close"),
        F.max("close_price").alias("highest_close"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    is_partly_missing = col("missing_closes").between(1, col("quote_count") - 1)
    return quote_stats.filter(
        (col("lowest_close") < col("highest_close")) | is_partly_missing
    )


def find_tsr_restatements(
    deliveries: DataFrame, dividends: DataFrame, cutoff_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return ticker-years whose current TSR differs from the TSR using prices as of `cutoff_days` after year end.

    The default cutoff allows time for routine deliveries to arrive. If all prices for a ticker-year arrived after the
    cutoff, `existed_at_closing` is false, which distinguishes it from one whose TSR was null at the cutoff.
    """
    cutoff_date = date_add(make_date(year("trade_date"), lit(12), lit(31)), cutoff_days)
    tsr_at_cutoff = annual_tsr(
        compute_price_endpoints(
            deliveries.filter(as_date("fetched_at") <= cutoff_date)
        ),
        dividends,
    )
    baseline = tsr_at_cutoff.select(
        *YEAR_KEY,
        lit(True).alias("existed_at_closing"),
        col("tsr").alias("closing_tsr")
    )
    return (
        annual_tsr(compute_price_endpoints(deliveries), dividends)
        .join(baseline, list(YEAR_KEY), "left")
        .fillna({"existed_at_closing": False})
        .filter(
            ~(col("existed_at_closing") & col("tsr").eqNullSafe(col("closing_tsr")))
        )
        .select(*baseline.columns, "tsr")
    )


def audit_dividend_quality(bronze_dividends: DataFrame, days: DataFrame) -> DataFrame:
    """Count, per symbol, the dividend rows excluded from annual TSR and those that are included but suspect."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    date = col("dividend_date")
    amount = col("dividend_amount")
    # Small enough to broadcast: at most one row per calendar day.
    trading_days = broadcast(
        days.select(
            as_date("trade_date").alias("dividend_date"),
            lit(True).alias("is_trading_day"),
        )
    )
    payments = cast_dividends(
        bronze_dividends.groupBy(*bronze_dividends.columns).count()
    )
    return (
        payments.join(trading_days, "dividend_date", "left")
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_rows_where(date.isNull()).alias("bad_dates"),
            count_rows_where(date.isNotNull() & col("is_trading_day").isNull()).alias(
                "off_calendar_dates"
            ),
            count_rows_where(amount.isNull()).alias("missing_amounts"),
            count_rows_where(amount <= 0).alias("non_positive_amounts"),
        )
    )


def find_missed_dividends(
    dividends: DataFrame, overdue_factor: float = OVERDUE_FACTOR
) -> DataFrame:
    """Return gaps between consecutive payment dates that exceed `overdue_factor` times the ticker's median interval.

    Either the company skipped a payment or the feed dropped one. In the latter case, annual TSR is understated.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("dividend_date")
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_interval = when(
        count("days_waited").over(unbounded_window) >= MIN_INTERVALS,
        percentile("days_waited", 0.5).over(unbounded_window),
    )
    return (
        aggregate_positive_daily_payments(dividends)
        .select(
            "ticker",
            lag("dividend_date").over(ticker_window).alias("previous_date"),
            "dividend_date",
        )
        .withColumn("days_waited", datediff("dividend_date", "previous_date"))
        .withColumn("usual_days", median_interval)
        .filter(col("days_waited") > col("usual_days") * overdue_factor)
    )


def find_unfetched_members(
    members: DataFrame, prices: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return index members whose `ticker` is missing from `prices` or `profiles`, with the affected index count."""
    coverage = members.groupBy("ticker").agg(count("*").alias("index_count"))
    for flag_column, source in {
        "needs_prices": prices,
        "needs_profile": profiles,
    }.items():
        fetched_tickers = (
            source.select("ticker").distinct().withColumn(flag_column, lit(False))
        )
        coverage = coverage.join(fetched_tickers, "ticker", "left").fillna(
            {flag_column: True}
        )
    return coverage.filter(col("needs_prices") | col("needs_profile"))


def map_sector_spellings(company_facts: DataFrame) -> DataFrame:
    """Map each sector spelling to its canonical name.

    Profiles and listing pages name sectors differently, so filling gaps from the pages splits one sector into several.
    Spellings are grouped by their companies' most common listing page sector. The most frequent spelling in each
    group is the canonical name.
    """
    pair_counts = (
        company_facts.filter(trim("sector") != "")
        .groupBy("sector", "gics_sector")
        .count()
    )
    frequency_sort_key = when(
        trim("gics_sector") != "", struct(-col("count"), "gics_sector")
    )
    spellings = pair_counts.groupBy("sector").agg(
        F.sum("count").alias("company_count"),
        min_by("gics_sector", frequency_sort_key).alias("listed_sector"),
    )
    sector_window = Window.partitionBy(lower(trim(coalesce("listed_sector", "sector"))))
    canonical_name = first("sector").over(
        sector_window.orderBy(desc("company_count"), "sector")
    )
    return spellings.withColumn("preferred_sector", canonical_name)
