"""Dimension tables of the star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from tickerlake.functions.dates import format_iso_date
from tickerlake.functions.numeric import finite
from tickerlake.operators.ranking import with_row_number
from tickerlake.settings import SUB_SECTOR_ID_OFFSET
from tickerlake.sources import schemas
from tickerlake.sources.inputs import COMPANY_FACTS

SUNDAY, SATURDAY = 1, 7


def standardize_companies(company_facts: DataFrame) -> DataFrame:
    """Conform bronze companies to the star schema: rename `industry` to `sub_sector` and drop the listing columns."""
    return company_facts.select(
        "symbol",
        "company_name",
        "sector",
        col("industry").alias("sub_sector"),
        "market_cap",
        finite("profit").alias("profit"),
    )


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_companies(COMPANY_FACTS.read(spark, data_dir))


def with_company_columns(
    df: DataFrame, companies: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given company columns on `ticker`. Unmatched tickers get nulls.

    The company table grows with the market, so Spark decides whether to broadcast it based on its measured size.
    """
    return df.join(
        companies.select(col("symbol").alias("ticker"), *columns), "ticker", "left"
    )


@dataclass(frozen=True)
class SectorDimensions:
    """The sector and sub-sector dimensions. A null name gets its own row, which sorts first."""

    sectors: DataFrame
    sub_sectors: DataFrame

    def combinations(self, companies: DataFrame) -> DataFrame:
        """Return distinct sector and sub-sector pairs with both keys. Joins are null-safe, so null names get a key."""
        pairs = companies.select(
            col("sector").alias("first"), col("sub_sector").alias("second")
        ).distinct()
        return (
            pairs.join(self.sectors, col("first").eqNullSafe(col("sector")))
            .join(self.sub_sectors, col("second").eqNullSafe(col("sub_sector")))
            .select(*schemas.SECTORS, *schemas.SUB_SECTORS)
        )

    def keyed_companies(self, companies: DataFrame) -> DataFrame:
        """Replace each company's sector and sub-sector names with foreign keys. A null name yields a null key."""
        joined = companies.join(self.sectors, "sector", "left").join(
            self.sub_sectors, "sub_sector", "left"
        )
        return joined.select(*schemas.COMPANY_DIMENSION)

    def named_companies(self, company_dim: DataFrame) -> DataFrame:
        """Join the sector and sub-sector names onto the company dimension."""
        return company_dim.join(self.sectors, "sector_id", "left").join(
            self.sub_sectors, "sub_sector_id", "left"
        )


def build_sector_dimensions(
    companies: DataFrame, sub_sector_offset: int = SUB_SECTOR_ID_OFFSET
) -> SectorDimensions:
    """Assign surrogate keys in name order, starting at 1 for sectors and `sub_sector_offset + 1` for sub-sectors."""
    names = companies.unpivot([], ["sector", "sub_sector"], "level", "name").distinct()
    numbered = with_row_number(names, ["name"], "number", group=["level"])

    def build_dimension(level: str, offset: int) -> DataFrame:
        surrogate_key = (col("number") + offset).cast("int").alias(f"{level}_id")
        return numbered.filter(col("level") == level).select(
            surrogate_key, col("name").alias(level)
        )

    return SectorDimensions(
        build_dimension("sector", 0), build_dimension("sub_sector", sub_sector_offset)
    )


def build_new_dimension_rows(
    existing: DataFrame, names: DataFrame, offset: int
) -> DataFrame:
    """Build (key, name) rows for names not in the dimension. Keys continue from its maximum, or `offset` if empty.

    A null name sorts last here, so that the keys of non-null names do not depend on whether it is also new.
    """
    key_col, name_col = existing.columns
    new_names = names.select(name_col).subtract(existing.select(name_col))
    max_key = existing.select(coalesce(F.max(key_col), lit(offset))).scalar()
    numbered = with_row_number(
        new_names.withColumn("is_missing", col(name_col).isNull()),
        ["is_missing", name_col],
        key_col,
    )
    return numbered.select(
        (col(key_col) + max_key).cast("int").alias(key_col), name_col
    )


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add the date parts of `trade_date`. `week_number` is the ISO week, while `year` is the calendar year."""
    trade_date = col("trade_date")
    return df.withColumns(
        {
            "formatted_date": format_iso_date(trade_date),
            "year": year(trade_date),
            "month": month(trade_date),
            "day": dayofmonth(trade_date),
            "quarter": quarter(trade_date),
            "weekday": dayofweek(trade_date),
            "week_number": weekofyear(trade_date),
            "is_weekend": when(
                dayofweek(trade_date).isin(SUNDAY, SATURDAY), "Yes"
            ).otherwise("No"),
            "day_of_year": dayofyear(trade_date),
        }
    )


def calendar(prices: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct trade date in `prices`."""
    return with_calendar_parts(prices.select("trade_date").distinct())


def summarize_symbol_coverage(
    prices: DataFrame, dividends: DataFrame, companies: DataFrame
) -> DataFrame:
    """Summarize each symbol's coverage across the three tables. A count is null if that table lacks the symbol."""
    symbol = col("ticker").alias("symbol")
    price_stats = prices.groupBy(symbol).agg(
        count("*").alias("price_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    dividend_stats = dividends.groupBy("symbol").agg(count("*").alias("dividend_rows"))
    company_stats = companies.select(
        "symbol", "company_name", lit(1).cast("bigint").alias("company_rows")
    )
    combined = price_stats.unionByName(dividend_stats, True).unionByName(
        company_stats, True
    )
    return combined.groupBy("symbol").agg(
        *(F.max(name).alias(name) for name in combined.columns if name != "symbol")
    )


def tickers(prices: DataFrame, dividends: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the ticker dimension, assigning consecutive surrogate keys in symbol order."""
    symbols = summarize_symbol_coverage(prices, dividends, companies).select(
        "symbol", "company_name", "first_date", "last_date"
    )
    return with_row_number(symbols, ["symbol"], "ticker_id").select(*schemas.TICKERS)
