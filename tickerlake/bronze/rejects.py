"""Shared schema and helpers for records rejected during extraction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tickerlake.sources.inputs import InputTable

FAILED_FETCH = "failed_fetch"


def _build_reject_struct(reason: str, position: Column, content: Column) -> Column:
    return struct(
        lit(reason).alias("reason"),
        position.cast("int").alias("position"),
        content.cast("string").alias("content"),
    )


def reject_row(reason: str, content: Column | None = None) -> Column:
    """Return a single-element array of rejects for an input row that is invalid as a whole."""
    return array(_build_reject_struct(reason, lit(None), lit(content)))


def reject_elements(
    elements: Column,
    reason: str,
    is_invalid: Callable[[Column, Column], Column],
    to_text: Callable[[Column], Column],
) -> Column:
    """Return one reject for each array element where `is_invalid(element, position)` is true."""
    return array_compact(
        transform(
            elements,
            lambda item, index: when(
                is_invalid(item, index),
                _build_reject_struct(reason, index, to_text(item)),
            ),
        )
    )


def build_quarantine_rows(
    df: DataFrame, source: InputTable, rejects: Column
) -> DataFrame:
    """Explode rejects into quarantine rows, using the source table's first column to identify the input row."""
    source_id = col(next(iter(source.schema))).alias("source_id")
    return df.select(lit(source.name).alias("source_table"), source_id, inline(rejects))


def count_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("source_table", "source_id", "reason").agg(
        count("*").alias("case_count")
    )
