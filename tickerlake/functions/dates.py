"""Calendar expressions for date and `timestamp_ntz` columns. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    trunc,
    unix_date,
    when,
    year,
)

from tickerlake.functions.columns import as_column

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a date or datetime. `lit` would interpret a datetime as local time."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_date(value: Column | str) -> Column:
    return as_column(value).cast("date")


def epoch_day(value: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(as_date(value))


def month_number(value: Column | str) -> Column:
    """Return a month index in which consecutive months differ by one, even across year boundaries."""
    return year(value) * 12 + month(value)


def period_start(value: Column | str, period: str) -> Column:
    """Truncate the value to the first day of its 'week' (Monday), 'month' or 'year'."""
    return trunc(as_date(value), period)


def format_iso_date(value: Column | str) -> Column:
    """Format the value's date as yyyy-MM-dd."""
    return as_date(value).cast("string")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept '2026-01'."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def us_week_number(value: Column | str) -> Column:
    """Return the US (not ISO) week of the year, 1 to 54. Week 1 starts on January 1 and later weeks on Sundays."""
    first_week_offset = dayofweek(period_start(value, "year")) - 1
    return (floor((dayofyear(value) - 1 + first_week_offset) / 7) + 1).cast("int")
