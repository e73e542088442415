"""Ordered window functions for partitions that may be too large for a single task.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to a single task, or the entire table if there is
no key. ``SlicedWindow`` splits such partitions into contiguous slices using sampled range bounds. The regular
window function runs within each slice, and a one-row summary per slice provides the carry-over values from the
other slices. The rows are shuffled once, and results don't depend on the choice of bounds.
"""

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from martwright.runtime import parallelism

SLICES_PER_TASK = 8
MIN_ROWS_PER_SLICE = 4_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 10


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class WindowFunction(ABC):
    """A window function over ``value`` that can be computed from per-slice partial results."""

    value: Column

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice, for use by the other slices."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carry-over value, computed from the slice summaries of the same key."""

    @abstractmethod
    def result(self, carry: Column, rows: WindowSpec) -> Column:
        """Return the final value for a row. ``carry`` is null if the key wasn't split."""


class PreviousNonNull(WindowFunction):
    """The last non-null value before the current row."""

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_rows(slice_window))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return coalesce(self.carried(self.value, rows), carry)


class NextValue(WindowFunction):
    """The value of the next row. Values must not be null."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return coalesce(self.carried(self.value, rows), carry)


class RunningSum(WindowFunction):
    """The cumulative sum, including the current row. Values must not be null; a constant 1 gives row numbers."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_rows(slice_window))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        running_window = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(self.value).over(running_window) + coalesce(carry, lit(0))


class PartitionSum(WindowFunction):
    """The sum over all rows with the same partition key."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return coalesce(carry, self.carried(self.value, rows))


class SlicedWindow:
    """A window partitioned by ``key`` (global if None) and ordered by ``order_by``, ascending with nulls first.

    The constructor samples ``reference_df`` to choose range bounds. The window can then be applied to any DataFrame
    with these columns, and is well balanced if the data is distributed like the sample. Rows that tie on
    ``order_by`` stay in the same slice.
    """

    def __init__(
        self, reference_df: DataFrame, key: str | None, order_by: Sequence[str]
    ):
        self._keys = [key] if key else []
        self._order = list(order_by)
        self._cuts = _sample_range_bounds(reference_df.select(*self._keys, *order_by))
        self._is_cut = lit(True)
        if key:
            # A key with only one range bound is no larger than two slices, so it isn't split.
            hot_keys = {
                value
                for value, count in Counter(bound[0] for bound in self._cuts).items()
                if count > 1
            }
            self._cuts = [bound for bound in self._cuts if bound[0] in hot_keys]
            self._is_cut = col(key).isin(*sorted(hot_keys - {None})) | (
                isnull(key) & lit(None in hot_keys)
            )

    def add(self, rows: DataFrame, **window_fns: WindowFunction) -> DataFrame:
        """Add one column per named window function."""
        partition_cols, sliced, carry_cols = (
            self._keys,
            rows,
            dict.fromkeys(window_fns, lit(None)),
        )
        if self._cuts:
            partition_cols = [*self._keys, "_slice"]
            sliced = _with_slice_number(rows, [*self._keys, *self._order], self._cuts)
            # Safe to broadcast: there is one summary per slice of a split key, so the number of bounds limits the size.
            carries = broadcast(self._carries(sliced, window_fns))
            join_condition = struct(*partition_cols) == col("_of")
            sliced = sliced.repartition(*partition_cols).join(
                carries, join_condition, "left"
            )
            carry_cols = {name: col(f"_carried_{name}") for name in window_fns}
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        result_cols = (
            fn.result(carry_cols[name], window).alias(name)
            for name, fn in window_fns.items()
        )
        return sliced.select(*rows.columns, *result_cols)

    def _carries(
        self, sliced: DataFrame, window_fns: dict[str, WindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self._order)
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        summaries = (
            fn.summary(sort_key).alias(name) for name, fn in window_fns.items()
        )
        carry_cols = (
            fn.carried(col(name), slice_window).alias(f"_carried_{name}")
            for name, fn in window_fns.items()
        )
        return (
            sliced.where(self._is_cut)
            .groupBy(*self._keys, "_slice")
            .agg(*summaries)
            .select(struct(*self._keys, "_slice").alias("_of"), *carry_cols)
        )


def _sample_range_bounds(sort_keys: DataFrame) -> list[tuple]:
    """Return sorted range bounds that split the rows into roughly equal slices, using a sample of limited size."""
    row_count = sort_keys.count()
    size_based_limit = max(row_count // MIN_ROWS_PER_SLICE, SLICES_PER_TASK)
    num_slices = min(
        SLICES_PER_TASK * parallelism(sort_keys.sparkSession),
        size_based_limit,
        MAX_SLICES,
    )
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
    sample = sorted(
        map(tuple, sort_keys.sample(fraction, seed=0).collect()),
        key=lambda sort_key: [(value is not None, value) for value in sort_key],
    )
    step = max(1, len(sample) // num_slices)
    return sample[step::step]


def _with_slice_number(
    rows: DataFrame, columns: list[str], bounds: list[tuple]
) -> DataFrame:
    """Add ``_slice``, the number of range bounds less than or equal to each row's sort key.

    This is a binary search with one projection per bit. Unlike a loop in a higher-order function, it supports codegen.
    """
    array_type = ArrayType(StructType([rows.schema[name] for name in columns]))
    slice_index = col("_slice")
    rows = rows.withColumns({"_position": struct(*columns), "_slice": lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = [
            dict(zip(columns, bound)) for bound in bounds[2**bit - 1 :: 2 ** (bit + 1)]
        ]
        pivot_array = from_json(
            lit(json.dumps(pivots, default=str)), array_type, {"mode": "FAILFAST"}
        )
        in_upper_half = when(
            get(pivot_array, slice_index) <= col("_position"), 1
        ).otherwise(0)
        rows = rows.withColumn("_slice", slice_index * 2 + in_upper_half)
    return rows.drop("_position")
