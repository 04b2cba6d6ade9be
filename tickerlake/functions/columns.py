"""Helpers for building expressions."""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import array, col, transform


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, binding the expensive expression to a lambda variable so it is evaluated once per row."""
    return transform(array(expr), lambda value: func(value))[0]


def cumulative_window(window_spec: WindowSpec) -> WindowSpec:
    """Frame an ordered window over all rows up to and including the current row."""
    return window_spec.rowsBetween(Window.unboundedPreceding, 0)


def before(window_spec: WindowSpec) -> WindowSpec:
    """Frame an ordered window over all rows before the current row."""
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)
