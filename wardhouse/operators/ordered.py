"""Skew-resistant row numbers, ranks and running aggregates.

A window function sends each group to a single task, and an unpartitioned window sends all rows to one.
These operators range-partition the rows instead, so a large group is split into consecutive slices
(partitions) of normal size. Each slice is processed independently and then combined with the aggregates
of the preceding slices, which requires at most two summary rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null
from wardhouse.operators.frames import match
from wardhouse.session import checkpoint

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _assign_slices(df: DataFrame, order: Order) -> DataFrame:
    """Add each row's slice id and position within it. Range boundaries are sampled, so the result is checkpointed."""
    sorted_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return checkpoint(
        sorted_df.withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), _POSITION_COLUMN: position}
        )
    )


def number_rows(df: DataFrame, order: Order, name: str, start: int = 1) -> DataFrame:
    """Assign consecutive row numbers in ``order`` from ``start``, like an auto-increment key.

    With an empty ``order``, rows are numbered in their existing partitions without a shuffle.
    """
    sliced = _assign_slices(df, order)
    slice_sizes = dict(sliced.groupBy(_SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=start,
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE_COLUMN)
    ]
    return sliced.withColumn(name, slice_offset + F.col(_POSITION_COLUMN)).drop(
        _SLICE_COLUMN, _POSITION_COLUMN
    )


def rank_rows(
    df: DataFrame, scores: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Rank all rows by an ``order`` on the ``scores`` columns. As in SQL ``RANK``, ties share a rank and leave a gap."""
    numbered = number_rows(df, [*order, F.xxhash64(*df.columns)], name)
    ranks = numbered.groupBy(*scores).agg(F.min(name).alias(name))
    return match(numbered.drop(name), ranks, scores)


@dataclass(frozen=True)
class Total:
    """An aggregate whose partial results over two ranges of rows can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> Total:
    """Define a running sum, which is 0 over no rows."""
    return Total(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def min_of(value: Column) -> Total:
    return Total(value, F.min, F.least)


def max_of(value: Column) -> Total:
    """Define a running maximum. On a struct that starts with the sort key, it yields the previous row like ``lag``."""
    return Total(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within each group of ``keys``, reusable for any number of running aggregates."""

    _sliced: DataFrame
    _keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> OrderedGroups:
        return cls(_assign_slices(df, [*keys, *order]), keys)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def before(self, **totals: Total) -> OrderedGroups:
        """Add a column for each named aggregate, computed over the group's preceding rows (excluding the current row)."""
        partition_cols = [_SLICE_COLUMN, *self._keys]
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(_POSITION_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_totals = self._sliced.withColumns(
            {
                name: t.aggregate(t.value).over(preceding_rows)
                for name, t in totals.items()
            }
        )
        combined = match(
            local_totals, F.broadcast(self._carried(totals)), partition_cols, "left"
        ).withColumns(
            {
                name: t.combine(F.col("_carried")[name], F.col(name))
                for name, t in totals.items()
            }
        )
        return OrderedGroups(combined.drop("_carried"), self._keys)

    def _carried(self, totals: dict[str, Total]) -> DataFrame:
        """Aggregate the preceding slices of each group that may span a slice boundary. Returns at most two rows per slice."""
        boundary_groups = self._sliced.where(
            (F.col(_POSITION_COLUMN) == 0) & (F.col(_SLICE_COLUMN) > 0)
        ).select(*self._keys)
        slice_totals = (
            match(self._sliced, F.broadcast(boundary_groups), self._keys, "semi")
            .groupBy(_SLICE_COLUMN, *self._keys)
            .agg(*(t.aggregate(t.value).alias(name) for name, t in totals.items()))
        )
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = (
            t.aggregate(F.col(name)).over(preceding_slices).alias(name)
            for name, t in totals.items()
        )
        return slice_totals.select(
            _SLICE_COLUMN, *self._keys, F.struct(*prefix_totals).alias("_carried")
        )
