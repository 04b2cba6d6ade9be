"""Extract company rows from JSON profiles and enrich them with listing page data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    when,
)

from tickerlake.bronze import rejects
from tickerlake.functions.json_text import parse_object_fields
from tickerlake.functions.numeric import finite, parse_double, parse_long
from tickerlake.operators.latest import latest_per_key
from tickerlake.sources import schemas
from tickerlake.sources.inputs import COMPANY_PROFILES

# The JSON key for each output column, and the placeholder that profiles use for missing values.
PROFILE_KEYS = {
    "company_name": "shortName",
    "sector": "sector",
    "industry": "industry",
    "market_cap": "marketCap",
    "profit": "profitMargins",
}
PLACEHOLDER = "N/A"

# The listing column to fall back to when a profile column is null.
LISTING_FALLBACKS = {
    "company_name": "entities",
    "sector": "gics_sector",
    "industry": "gics_industry",
}


def _parse_profile_json() -> Column:
    return parse_object_fields(col("info"), list(PROFILE_KEYS.values()))


def parse_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Parse profiles whose `info` is a JSON object into typed columns. Missing or unparseable values become null."""
    parsed = profiles.select(
        "symbol",
        "fetched_at",
        "profile_id",
        explode(array_compact(array(_parse_profile_json()))).alias("profile"),
    )
    raw_fields = {column: col("profile")[key] for column, key in PROFILE_KEYS.items()}
    return parsed.withColumns(
        {
            **{
                column: nullif(raw_fields[column], lit(PLACEHOLDER))
                for column in LISTING_FALLBACKS
            },
            "market_cap": parse_long(raw_fields["market_cap"]),
            "profit": parse_double(raw_fields["profit"]),
        }
    ).drop("profile")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest valid profile for each symbol."""
    latest_profiles = latest_per_key(
        parse_valid_profiles(profiles), ["symbol"], ["fetched_at", "profile_id"]
    )
    return latest_profiles.select(*schemas.COMPANIES)


def fill_from_listings(companies: DataFrame, listings: DataFrame) -> DataFrame:
    """Add listing columns to companies and use them as fallbacks for a null name, sector or sub-sector."""
    filled_columns = {
        column: coalesce(column, fallback)
        for column, fallback in LISTING_FALLBACKS.items()
    }
    return (
        companies.join(listings, "symbol", "left")
        .withColumns(filled_columns)
        .select(*schemas.COMPANY_FACTS)
    )


def apply_profile_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a company row for each profile update, keeping the existing value wherever the update is null."""
    prefixed_updates = updates.withColumnsRenamed(
        {column: f"fresh_{column}" for column in PROFILE_KEYS}
    )
    merged_columns = {
        column: coalesce(f"fresh_{column}", column) for column in PROFILE_KEYS
    }
    return (
        prefixed_updates.join(existing, "symbol", "left")
        .withColumns(merged_columns)
        .select(*existing.columns)
    )


def with_finite_profit(companies: DataFrame) -> DataFrame:
    return companies.withColumn("profit", finite("profit"))


def unusable_profiles(profiles: DataFrame) -> DataFrame:
    """Build quarantine rows for failed fetches and payloads that are not JSON objects."""
    rejections = when(
        col("info").isNull(), rejects.reject_row(rejects.FAILED_FETCH)
    ).when(
        _parse_profile_json().isNull(), rejects.reject_row("not_object", col("info"))
    )
    return rejects.build_quarantine_rows(profiles, COMPANY_PROFILES, rejections)
