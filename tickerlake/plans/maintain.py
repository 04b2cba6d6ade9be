"""Incremental updates of stored tables from newly fetched data, without a full rebuild. Every job is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, make_date, year

from tickerlake.bronze import companies
from tickerlake.bronze.dividends import get_finalised_histories
from tickerlake.operators.changes import detect_changes, with_changes_applied
from tickerlake.operators.skew import broadcast_if_small
from tickerlake.session import run_concurrently
from tickerlake.settings import SUB_SECTOR_ID_OFFSET, LoadWindow
from tickerlake.silver import dimensions, yearly
from tickerlake.sources import merge
from tickerlake.sources.layers import BAR_KEY, YEAR_KEY, BronzeLayer, SilverLayer
from tickerlake.sources.tables import ParquetTable
from tickerlake.sources.workspace import materialize


def merge_prices(silver: SilverLayer, landed_bars: DataFrame) -> DataFrame:
    """Upsert new and restated bars into the price fact table and return the applied changes."""
    changes = merge.get_pending_changes(silver.prices, landed_bars)
    merge.apply_changes(silver.prices, changes)
    return changes


def refresh_prices(silver: SilverLayer, landed_bars: DataFrame) -> DataFrame:
    """Update the price fact, both annual facts and the calendar from new bars, and return the price changes."""
    silver.require_settled()
    silver.dividends.recover()
    changes = merge.get_pending_changes(silver.prices, landed_bars)
    run_concurrently(
        silver.spark,
        lambda: refresh_annual_facts(silver, changes, silver.dividends.read()),
        lambda: merge.upsert(silver.calendar, dimensions.calendar(changes)),
    )
    # Merge the prices last, so that a restarted run detects the same changes and repeats the steps above.
    merge.apply_changes(silver.prices, changes)
    return changes


def refresh_annual_facts(
    silver: SilverLayer, changes: DataFrame, dividends: DataFrame
) -> None:
    """Update the annual fact tables to reflect the stored bars with the materialized `changes` applied.

    Each ticker is recomputed from the year of its earliest change onward, because a restated year-end close also
    affects the next year's first return. Other years keep their values, but their volatility rows may be inserted or
    deleted when the market's latest year changes, which only requires the stored yearly summary. Only price partitions
    that contain stale years are read.
    """
    for table in (silver.yearly_summary, silver.tsr, silver.volatility):
        table.recover()
        table.require_complete()
    first_changed_years = materialize(
        changes.groupBy("ticker").agg(year(F.min("trade_date")).alias("from_year"))
    )
    if first_changed_years.isEmpty():
        return
    first_changed_years = broadcast_if_small(first_changed_years)

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.join(first_changed_years, "ticker")
            .filter(col("year") >= col("from_year"))
            .select(*df.columns)
        )

    stored_summary = silver.yearly_summary.read()
    stale_years = filter_affected(stored_summary).withColumn(
        "trade_date", make_date("year", lit(1), lit(1))
    )
    candidate_bars = silver.prices.read(silver.prices.partitions_of(stale_years))
    stale_bars = filter_affected(
        candidate_bars.withColumn("year", year("trade_date"))
    ).drop("year")
    unaffected = stored_summary.join(
        filter_affected(stored_summary), list(YEAR_KEY), "left_anti"
    )
    prior_years = unaffected.join(first_changed_years, "ticker", "left_semi")
    recomputed = yearly.compute_incremental_summary(
        prior_years, with_changes_applied(stale_bars, changes, BAR_KEY)
    )
    summary = materialize(unaffected.unionByName(recomputed))
    run_concurrently(
        silver.spark,
        lambda: merge.synchronise(
            silver.yearly_summary, filter_affected(summary), filter_affected
        ),
        lambda: merge.synchronise(
            silver.tsr,
            yearly.annual_tsr(filter_affected(summary), dividends),
            filter_affected,
        ),
        lambda: merge.synchronise(silver.volatility, yearly.annual_volatility(summary)),
    )


@dataclass(frozen=True)
class _PaymentChanges:
    """Symbols with changed payments, the affected partitions, and all post-merge rows of those partitions."""

    symbols: DataFrame
    partitions: list[str]
    rows: DataFrame


def _detect_payment_changes(
    table: ParquetTable, histories: DataFrame, window: LoadWindow
) -> _PaymentChanges:
    def explode_payments(histories_df: DataFrame) -> DataFrame:
        return histories_df.select("symbol", inline("payments"))

    def join_on_date_range(
        df: DataFrame, histories_df: DataFrame, join_type: str
    ) -> DataFrame:
        date_ranges = histories_df.select(
            col("symbol").alias("fetched"), "since", "until"
        )
        is_in_range = (col("dividend_date") >= col("since")) & (
            col("dividend_date") < col("until")
        )
        return df.join(
            date_ranges, (col("symbol") == col("fetched")) & is_in_range, join_type
        )

    table.recover()
    finalised = materialize(get_finalised_histories(histories, window))
    existing = join_on_date_range(
        table.read(table.partitions_of(finalised)), finalised, "left_semi"
    )
    signed = (
        explode_payments(finalised)
        .withColumn("sign", lit(1))
        .unionByName(existing.withColumn("sign", lit(-1)))
    )
    differences = (
        signed.groupBy(*table.schema).agg(F.sum("sign").alias("net")).filter("net != 0")
    )
    changed = materialize(
        finalised.join(differences.select("symbol").distinct(), "symbol")
    )
    partitions = table.partitions_of(changed)
    unaffected = join_on_date_range(table.read(partitions), changed, "left_anti")
    return _PaymentChanges(
        changed.select("symbol"),
        partitions,
        unaffected.unionByName(explode_payments(changed)),
    )


def merge_dividends(
    silver: SilverLayer, histories: DataFrame, window: LoadWindow
) -> None:
    """Merge fetched histories into the dividend fact table, rewriting only the buckets with changed payments.

    Payments have no unique key, because a duplicate row represents a second payment. Each symbol's latest history
    therefore replaces all of its stored payments in the date range for which that history is complete. Payments with
    a later or null date are preserved.
    """
    changes = _detect_payment_changes(silver.dividends, histories, window)
    if changes.partitions:
        silver.dividends.replace_partitions(changes.partitions, changes.rows)


def refresh_dividends(
    silver: SilverLayer, histories: DataFrame, window: LoadWindow
) -> None:
    """Merge dividend histories and recompute TSR for changed symbols from the yearly summary, without reading bars."""
    silver.require_settled()
    silver.yearly_summary.recover()
    changes = _detect_payment_changes(silver.dividends, histories, window)

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(changes.symbols.toDF("ticker"), "ticker", "left_semi")

    if changes.partitions:
        merge.synchronise(
            silver.tsr,
            yearly.annual_tsr(
                filter_affected(silver.yearly_summary.read()), changes.rows
            ),
            filter_affected,
        )
        # Write the payments last, so that a restarted run detects the same changes and repeats the TSR update.
        silver.dividends.replace_partitions(changes.partitions, changes.rows)


def merge_companies(bronze: BronzeLayer, profiles: DataFrame) -> DataFrame:
    """Upsert the latest valid company profiles and return the changes. Missing values never overwrite stored ones."""
    table = bronze.companies
    table.recover()
    existing = companies.with_finite_profit(table.read())
    updated = companies.apply_profile_updates(
        existing, companies.get_latest_profiles(profiles)
    )
    changes = materialize(detect_changes(existing, updated, table.key))
    merge.apply_changes(table, changes)
    return changes


def extend_dimension(
    table: ParquetTable, names: DataFrame, offset: int = 0
) -> DataFrame:
    """Add new names to the sector or sub-sector dimension, preserving existing keys, and return the new rows."""
    table.recover()
    existing = table.read()
    new_rows = materialize(dimensions.build_new_dimension_rows(existing, names, offset))
    if not new_rows.isEmpty():
        # Replace rather than append: after a partial append, a rerun would assign the remaining names different keys.
        table.replace_all(existing.unionByName(new_rows))
    return new_rows


def extend_sub_sectors(silver: SilverLayer, profiles: DataFrame) -> DataFrame:
    """Assign surrogate keys to new sub-sectors in the latest profiles and return the new rows."""
    names = (
        companies.get_latest_profiles(profiles)
        .select(col("industry").alias("sub_sector"))
        .dropna()
    )
    return extend_dimension(silver.sub_sectors, names, SUB_SECTOR_ID_OFFSET)


def refresh_company_dimensions(silver: SilverLayer, company_facts: DataFrame) -> None:
    """Upsert bronze-schema companies into their dimension and update the bridge table, preserving existing keys."""
    silver.require_settled()
    standardized = materialize(dimensions.standardize_companies(company_facts))
    run_concurrently(
        silver.spark,
        lambda: extend_dimension(silver.sectors, standardized),
        lambda: extend_dimension(
            silver.sub_sectors, standardized, SUB_SECTOR_ID_OFFSET
        ),
    )
    taxonomy = _read_taxonomy(silver)
    merge.upsert(silver.companies, taxonomy.keyed_companies(standardized))
    sector_pairs = taxonomy.combinations(
        taxonomy.named_companies(silver.companies.read())
    )
    merge.synchronise(silver.bridge, sector_pairs.select(*silver.bridge.schema))


def refresh_companies(silver: SilverLayer, profiles: DataFrame) -> None:
    """Refresh the company dimensions from the latest valid profiles. Missing values never overwrite stored ones."""
    for table in (silver.sectors, silver.sub_sectors, silver.companies):
        table.recover()
    denormalized = _read_taxonomy(silver).named_companies(silver.companies.read())
    existing = denormalized.withColumnRenamed("sub_sector", "industry")
    refresh_company_dimensions(
        silver,
        companies.apply_profile_updates(
            existing, companies.get_latest_profiles(profiles)
        ),
    )


def _read_taxonomy(silver: SilverLayer) -> dimensions.SectorDimensions:
    return dimensions.SectorDimensions(silver.sectors.read(), silver.sub_sectors.read())
