"""Rolling sums, maxima and minima over long trailing windows.

Spark recomputes a sliding frame for every row, so a span of 252 costs 252 steps per row. These expressions aggregate
a short frame once and combine lagged copies of it, reducing the cost to about twice the square root of the span.
Unlike differences of cumulative sums, they lose no precision after an outlier. They need no extra sort or shuffle.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lag, least, row_number, when


def _aggregate_subwindows(
    aggregate: Column, span: int, window_spec: WindowSpec, skip: int
) -> list[Column]:
    """Return partial aggregates over adjacent, equal-sized frames that together cover the span."""
    divisors = [width for width in range(1, span + 1) if span % width == 0]
    width = min(divisors, key=lambda candidate: candidate + 2 * span // candidate)
    partial_agg = aggregate.over(window_spec.rowsBetween(1 - width, 0))
    return [
        lag(partial_agg, skip + offset).over(window_spec)
        for offset in range(0, span, width)
    ]


def _trailing_aggregate(
    aggregate: Column,
    combine: Callable[[Column, Column], Column],
    span: int,
    window_spec: WindowSpec,
    skip: int,
) -> Column:
    has_full_window = row_number().over(window_spec) >= span + skip
    return when(
        has_full_window,
        reduce(combine, _aggregate_subwindows(aggregate, span, window_spec, skip)),
    )


def trailing_mean(value: Column | str, span: int, window_spec: WindowSpec) -> Column:
    """Return the mean of the last `span` values, or null until the window is full. Values must be non-null."""
    return _trailing_aggregate(F.sum(value), operator.add, span, window_spec, 0) / span


def trailing_high(
    value: Column | str, span: int, window_spec: WindowSpec, skip: int = 0
) -> Column:
    """Return the maximum of `span` values ending `skip` rows before the current row. Null until the window is full."""
    return _trailing_aggregate(F.max(value), greatest, span, window_spec, skip)


def trailing_low(
    value: Column | str, span: int, window_spec: WindowSpec, skip: int = 0
) -> Column:
    """Return the minimum of `span` values ending `skip` rows before the current row. Null until the window is full."""
    return _trailing_aggregate(F.min(value), least, span, window_spec, skip)
