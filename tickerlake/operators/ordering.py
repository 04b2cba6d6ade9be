"""Row numbers and lag/lead values for groups that may be too large for one task.

A window sends an entire group to a single task. To avoid this, rows are range-partitioned into evenly sized slices,
windows run within each slice, and state is propagated across slice boundaries using one summary row per slice.
Group columns must not be null, and the sort key must be unique within a group.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tickerlake.functions.columns import before
from tickerlake.sources.workspace import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with its group and sort columns (ascending, nulls first). Created by `build_ordered_groups`."""

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    slice_count: int

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def narrowed(self, condition: Column) -> Self:
        """Filter rows by `condition` and materialize the result for reuse in later steps."""
        return replace(self, sliced=materialize(self.sliced.filter(condition)))

    def with_position(
        self, position_col: str = "position", size_col: str = "group_size"
    ) -> Self:
        """Add each row's zero-based position within its group and the group's row count."""
        slice_window = Window.partitionBy(*self._slice_key)
        if self.slice_count == 1:
            with_offsets_df = self.sliced.withColumns(
                {
                    position_col: lit(0).cast("bigint"),
                    size_col: count("*").over(slice_window),
                }
            )
        else:
            group_window = Window.partitionBy(*self.group)
            slice_offsets_df = (
                self.sliced.groupBy(*self._slice_key)
                .count()
                .select(
                    *self._slice_key,
                    coalesce(
                        F.sum("count").over(
                            before(group_window.orderBy(_SLICE_COLUMN))
                        ),
                        lit(0),
                    ).alias(position_col),
                    F.sum("count").over(group_window).alias(size_col),
                )
            )
            with_offsets_df = self.sliced.join(slice_offsets_df, self._slice_key)
        position_in_slice = row_number().over(slice_window.orderBy(*self.order)) - 1
        return replace(
            self,
            sliced=with_offsets_df.withColumn(
                position_col, col(position_col) + position_in_slice
            ),
        )

    def with_previous(self, columns: Mapping[str, str]) -> Self:
        """For each `output: source` column pair, add the previous non-null source value within the group."""
        return self._with_nearest(columns, asc, max_by)

    def with_next(self, columns: Mapping[str, str]) -> Self:
        """For each `output: source` column pair, add the next non-null source value within the group."""
        return self._with_nearest(columns, desc, min_by)

    @property
    def _slice_key(self) -> list[str]:
        return [*self.group, _SLICE_COLUMN]

    def _with_nearest(
        self,
        columns: Mapping[str, str],
        sort_direction: Callable,
        boundary_agg: Callable,
    ) -> Self:
        slice_window = before(
            Window.partitionBy(*self._slice_key).orderBy(
                *map(sort_direction, self.order)
            )
        )
        nearest_in_slice = {
            name: last(source, True).over(slice_window)
            for name, source in columns.items()
        }
        if self.slice_count == 1:
            return replace(self, sliced=self.sliced.withColumns(nearest_in_slice))

        boundary_values_df = self.sliced.groupBy(*self._slice_key).agg(
            *(
                boundary_agg(
                    source, when(col(source).isNotNull(), struct(*self.order))
                ).alias(name)
                for name, source in columns.items()
            )
        )
        group_window = before(
            Window.partitionBy(*self.group).orderBy(sort_direction(_SLICE_COLUMN))
        )
        fill_values_df = boundary_values_df.withColumns(
            {name: last(name, True).over(group_window) for name in columns}
        )
        # Few groups span multiple slices, so nearly all of these rows have only null values. Drop them before the join.
        fill_values_df = fill_values_df.filter(
            reduce(operator.or_, (col(name).isNotNull() for name in columns))
        )
        joined_df = self.sliced.join(fill_values_df, self._slice_key, "left")
        return replace(
            self,
            sliced=joined_df.withColumns(
                {name: coalesce(nearest_in_slice[name], name) for name in columns}
            ),
        )


def build_ordered_groups(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Range-partition the rows into slices, materializing the result to keep the sampled boundaries stable.

    Adaptive query execution (AQE) coalesces small inputs into a single slice.
    """
    sliced_df = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    return OrderedGroups(
        sliced_df, tuple(group), tuple(order_by), sliced_df.rdd.getNumPartitions()
    )
