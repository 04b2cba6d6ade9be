"""Arithmetic that returns null instead of an error or a non-finite value, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ln, try_divide, when

from tickerlake.functions.columns import as_column

_DECIMAL_NUMBER = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?\s*+\z"
)


def finite(value: Column | str) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < math.inf, as_column(value))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return `new / old - 1`, or null when `old` is zero."""
    return try_divide(new, old) - 1


def log_ratio(new: Column | str, old: Column | str) -> Column:
    """Return `ln(new / old)`, or null if the ratio is undefined or not positive."""
    return ln(try_divide(new, old))


def annualise(period_stddev: Column | str, periods_per_year: int) -> Column:
    """Annualise a single-period standard deviation."""
    return as_column(period_stddev) * math.sqrt(periods_per_year)


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Build a weighted mean aggregate that ignores rows with a null value or weight."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def parse_double(text: Column) -> Column:
    """Parse a string as a finite double. A plain cast would also accept 'Infinity', '1f' and '0x1p3'."""
    return finite(when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse a string as a 64-bit integer, also accepting forms such as '1200.0' and '1.2e3'."""
    return (
        when(text.rlike(_DECIMAL_NUMBER), text)
        .try_cast("decimal(38,0)")
        .try_cast("bigint")
    )
