"""Entry points for the analytics queries. Each query reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.analytics import (
    audits,
    backtest,
    comovement,
    income,
    indexes,
    lookalikes,
    market,
    performance,
    quality,
    risk,
    sectors,
    series,
    sketches,
)
from tickerlake.bronze.companies import parse_valid_profiles
from tickerlake.bronze.listings import read_snapshots
from tickerlake.bronze.prices import explode_quotes
from tickerlake.settings import (
    BENCHMARK_TICKER,
    INITIAL_INVESTMENT,
    LATE_AFTER_DAYS,
    TOP_N,
)
from tickerlake.silver.dimensions import read_companies
from tickerlake.silver.dividends import read_dividends
from tickerlake.silver.prices import (
    get_latest_bars,
    filter_positive_closes,
    read_bars,
    read_returns,
    split_skewed_deliveries,
    with_finite_prices,
)
from tickerlake.silver.yearly import read_annual_tsr, read_yearly_facts
from tickerlake.sources.inputs import (
    COMPANY_FACTS,
    COMPANY_PROFILES,
    DIVIDEND_PAYMENTS,
    PRICE_DOWNLOADS,
    STOCK_BARS,
)
from tickerlake.sources.layers import Layer


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing and implausible price data per ticker."""
    return quality.audit_price_quality(STOCK_BARS.read(spark, data_dir))


def orphan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that inner joins between prices, dividends and companies would drop."""
    prices = STOCK_BARS.read(spark, data_dir)
    return quality.find_orphan_symbols(
        prices, read_dividends(spark, data_dir), read_companies(spark, data_dir)
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how later fetches revised previously delivered bars."""
    return quality.find_revisions(
        split_skewed_deliveries(STOCK_BARS.read(spark, data_dir))
    )


def price_spike_repair(
    spark: SparkSession, data_dir: str, factor: float = quality.SPIKE_FACTOR
) -> DataFrame:
    """Find erroneous one-day price spikes and propose a corrected close for each."""
    return quality.find_price_spikes(read_bars(spark, data_dir), factor)


def missing_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a listed ticker has no valid price."""
    deliveries = STOCK_BARS.read(spark, data_dir)
    return quality.find_price_gaps(
        get_latest_bars(deliveries), series.get_trading_days(deliveries)
    )


def download_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with conflicting close prices across overlapping downloads."""
    return audits.find_download_conflicts(
        explode_quotes(PRICE_DOWNLOADS.read(spark, data_dir))
    )


def tsr_restatements(
    spark: SparkSession, data_dir: str, closing_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Find annual returns restated by late-arriving or corrected prices after the year was closed."""
    return audits.find_tsr_restatements(
        STOCK_BARS.read(spark, data_dir), read_dividends(spark, data_dir), closing_days
    )


def dividend_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, misdated and implausible dividend payments per symbol."""
    trading_days = series.get_trading_days(STOCK_BARS.read(spark, data_dir))
    return audits.audit_dividend_quality(
        DIVIDEND_PAYMENTS.read(spark, data_dir), trading_days
    )


def missed_dividends(
    spark: SparkSession, data_dir: str, factor: float = audits.OVERDUE_FACTOR
) -> DataFrame:
    """Find gaps in each ticker's dividend schedule that indicate a skipped payment or missing record."""
    return audits.find_missed_dividends(read_dividends(spark, data_dir), factor)


def unfetched_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current index members with no ingested price or no ingested profile, for the fetchers to backfill."""
    stored_closes = filter_positive_closes(
        with_finite_prices(STOCK_BARS.read(spark, data_dir))
    ).select("ticker")
    landed_closes = filter_positive_closes(
        explode_quotes(PRICE_DOWNLOADS.read(spark, data_dir))
    ).select("ticker")
    stored_profiles = read_companies(spark, data_dir).select("symbol")
    landed_profiles = parse_valid_profiles(
        COMPANY_PROFILES.read(spark, data_dir)
    ).select("symbol")
    return audits.find_unfetched_members(
        indexes.get_current_members(read_snapshots(spark, data_dir)),
        stored_closes.union(landed_closes),
        stored_profiles.union(landed_profiles).toDF("ticker"),
    )


def sector_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sector's spelling variants to its canonical name."""
    return audits.map_sector_spellings(COMPANY_FACTS.read(spark, data_dir))


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker to the trading calendar and forward-fill missing closes."""
    deliveries = STOCK_BARS.read(spark, data_dir)
    return series.forward_fill_closes(
        get_latest_bars(deliveries), series.get_trading_days(deliveries)
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per ticker and month, including the monthly return."""
    return series.monthly_bars(read_bars(spark, data_dir))


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, the trailing one-year high and rolling volatility for each bar."""
    return series.compute_rolling_statistics(read_bars(spark, data_dir))


def yearly_tsr_extremes(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return each year's highest and lowest non-null total shareholder returns (TSR), with company and sector."""
    return performance.get_tsr_extremes(
        read_annual_tsr(spark, data_dir), read_companies(spark, data_dir), count
    )


def year_to_date_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close with the first and last close of its year."""
    return performance.compute_ytd_performance(read_bars(spark, data_dir))


def total_return_all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split annual total return into price and dividend components, including tickers that pay no dividends."""
    return performance.compute_total_returns(
        read_bars(spark, data_dir), read_dividends(spark, data_dir)
    )


def risk_adjusted_leaders(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the companies with the highest return-to-volatility ratio per sector and year."""
    return performance.get_risk_adjusted_leaders(
        read_yearly_facts(spark, data_dir), read_companies(spark, data_dir), count
    )


def tsr_quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between TSR quintiles to measure performance persistence."""
    return performance.count_quintile_transitions(read_annual_tsr(spark, data_dir))


def momentum_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-month return for each decile of trailing one-year momentum."""
    return performance.compute_momentum_decile_returns(read_bars(spark, data_dir))


def sector_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual return and volatility to sub-sector, sector and market level."""
    return sectors.roll_up_performance(
        read_yearly_facts(spark, data_dir), read_companies(spark, data_dir)
    )


def sector_market_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sub-sector's size, share of its sector, profit margin and largest company."""
    return sectors.compute_market_structure(read_companies(spark, data_dir))


def sector_weekly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value per sector and week, with market share and week-over-week change."""
    return sectors.compute_weekly_turnover(
        read_bars(spark, data_dir), read_companies(spark, data_dir)
    )


def sector_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weighted price index for each sector."""
    return sectors.compute_index_levels(
        read_bars(spark, data_dir), read_companies(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per sector and year."""
    return sketches.estimate_return_quantiles(
        read_returns(spark, data_dir), read_companies(spark, data_dir)
    )


def approx_active_tickers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write a sketch of traded tickers per sector and month, then estimate monthly and yearly distinct counts."""
    sketch_table = Layer.for_output(spark, output_root, data_dir).table(
        "activity_sketches", sketches.ACTIVITY_SKETCH_SCHEMA
    )
    monthly_sketches = sketches.build_activity_sketches(
        STOCK_BARS.read(spark, data_dir), read_companies(spark, data_dir)
    )
    return sketches.estimate_active_tickers(sketch_table.overwrite(monthly_sketches))


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = risk.EWMA_DECAY
) -> DataFrame:
    """Compute exponentially weighted moving average (EWMA) volatility per ticker and day."""
    return risk.ewma_volatility(read_returns(spark, data_dir), decay)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.max_drawdown(read_bars(spark, data_dir))


def historical_value_at_risk(
    spark: SparkSession, data_dir: str, position: float = INITIAL_INVESTMENT
) -> DataFrame:
    """Compute a position's one-day 95% value at risk and expected shortfall per ticker and year."""
    return risk.compute_value_at_risk(read_returns(spark, data_dir), position)


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """Compute beta, alpha and correlation against the benchmark per ticker and year."""
    return risk.market_beta(read_returns(spark, data_dir), benchmark)


def daily_top_movers(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the top gainers and losers for each trading day."""
    return market.get_top_movers(read_bars(spark, data_dir), count)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers and new one-year highs and lows for each trading day."""
    return market.compute_breadth(read_bars(spark, data_dir))


def volume_spikes(
    spark: SparkSession, data_dir: str, factor: float = market.VOLUME_SPIKE_FACTOR
) -> DataFrame:
    """Find days on which a ticker's volume far exceeded its recent baseline."""
    return market.volume_spikes(read_bars(spark, data_dir), factor)


def return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily returns by weekday, month and quarter."""
    return market.compute_seasonality(read_returns(spark, data_dir))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing one-year dividend yield at the last close of each month."""
    return income.compute_trailing_yield(
        read_bars(spark, data_dir), read_dividends(spark, data_dir)
    )


def reinvested_total_return(
    spark: SparkSession, data_dir: str, investment: float = INITIAL_INVESTMENT
) -> DataFrame:
    """Compute the daily value of an investment in each ticker with all dividends reinvested."""
    return income.compute_reinvested_value(
        read_bars(spark, data_dir), read_dividends(spark, data_dir), investment
    )


def tsr_portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    count: int = TOP_N,
    investment: float = INITIAL_INVESTMENT,
) -> DataFrame:
    """Backtest the daily value of a portfolio of each sector's prior-year top performers, rebalanced annually."""
    deliveries = STOCK_BARS.read(spark, data_dir)
    tables = (
        get_latest_bars(deliveries),
        read_dividends(spark, data_dir),
        read_companies(spark, data_dir),
    )
    return backtest.backtest_sector_portfolios(
        *tables, series.get_trading_days(deliveries), count, investment
    )


def dividend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annual dividends, their growth and the streak of consecutive increases."""
    return income.compute_dividend_growth(read_dividends(spark, data_dir))


def dividend_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price returns on the trading days around dividend dates."""
    return income.compute_event_returns(
        read_bars(spark, data_dir), read_dividends(spark, data_dir)
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's internal rate of return from its purchase, dividend and sale cash flows."""
    return income.compute_money_weighted_returns(
        read_bars(spark, data_dir), read_dividends(spark, data_dir)
    )


def index_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when symbols joined or left each index by comparing consecutive snapshots of its listing page."""
    return indexes.find_membership_changes(read_snapshots(spark, data_dir))


def index_member_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's daily return using point-in-time membership to avoid survivorship bias."""
    return indexes.compute_member_returns(
        read_snapshots(spark, data_dir), read_bars(spark, data_dir)
    )


def index_sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member count and market cap weight per index and sector, using current membership."""
    members = indexes.get_current_members(read_snapshots(spark, data_dir))
    return sectors.compute_index_weights(members, read_companies(spark, data_dir))


def index_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each index's current members, with one row per pair."""
    members = indexes.get_distinct_current_members(read_snapshots(spark, data_dir))
    return comovement.compute_pairwise_correlations(
        members, read_returns(spark, data_dir)
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = comovement.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Find connected components of index members with highly correlated returns to identify concentration risk."""
    members = indexes.get_distinct_current_members(read_snapshots(spark, data_dir))
    return comovement.find_comovement_groups(
        members, read_returns(spark, data_dir), threshold
    )


def approx_lookalike_tickers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = lookalikes.SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find ticker pairs across the market with near-identical returns, such as share classes of one company."""
    return lookalikes.find_similar_pairs(read_returns(spark, data_dir), threshold)
