"""Window functions that stay parallel under key skew.

A standard window sends all rows for a key to one task. This module detects hot keys by sampling and
range-partitions each into slices of consecutive rows. The window runs per slice, and state from other slices
(a subtotal or last value) is joined from a carry table with one row per slice. Sampling only determines the
slice boundaries, so results are exact. Without hot keys, the plan is a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    last,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from arenamart.functions.values import as_column, coalesce_zero
from arenamart.operators.grain import count_duplicates
from arenamart.operators.joins import null_safe_join

# Config key for the minimum average rows per slice. The default scales with the number of shuffle partitions.
SLICE_ROWS_SETTING = "spark.arenamart.sliceRows"

# Maximum sample size in rows. This bounds everything this module collects or broadcasts.
MAX_SLICES = 50_000

_SLICES_PER_PARTITION = 16
_SLICE_ROWS_PER_PARTITION = 128
_HOT_KEY_MIN_SAMPLES = 4

_SLICE = "_slice"
_POSITION = "_position"
_CARRY = "_carry"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function split into three steps: evaluate within a slice, aggregate across slices, and combine."""

    within_slice: Callable[[WindowSpec], Column]
    across_slices: Callable[[WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> SlicedFunction:
    """Compute the cumulative sum of `value` within the group, including the current row."""
    return SlicedFunction(
        within_slice=lambda window: coalesce_zero(
            F.sum(value).over(_frame_up_to(window, 0))
        ),
        across_slices=lambda window: F.sum(F.sum(value)).over(_frame_up_to(window, -1)),
        combine=lambda local, carry: local + coalesce_zero(carry),
    )


def previous_non_null(value: Column | str) -> SlicedFunction:
    """Compute the last non-null `value` in the group before the current row."""
    last_in_slice = max_by(value, when(as_column(value).isNotNull(), col(_POSITION)))
    return SlicedFunction(
        within_slice=lambda window: last(value, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        across_slices=lambda window: last(last_in_slice, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
        combine=coalesce,
    )


def group_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> SlicedFunction:
    """Aggregate `value` over the entire group. `agg_func` must be sum, min or max."""
    return SlicedFunction(
        within_slice=lambda window: agg_func(value).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
        across_slices=lambda window: agg_func(agg_func(value)).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order_by`, ascending with nulls first.

    Rows must be unique on `keys` and `order_by` combined. Collapse duplicates into counts beforehand or use
    `counted`, which also avoids sorting a large number of duplicates in one slice.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_hot: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Sample `df` and split its hot keys into slices. This triggers a Spark job.

        If given, `like` is sampled instead. It should be cheaper to compute and have a similar distribution.
        """
        columns = [*keys, *order_by]
        key_hash = xxhash64(*keys) if keys else lit(0)
        bounds_by_key = _sample_hot_keys(
            (df if like is None else like).select(*columns), key_hash
        )
        if not bounds_by_key:
            return cls(df, keys, order_by)
        bounds_json = (
            "["
            + ",".join(
                bound for key_bounds in bounds_by_key.values() for bound in key_bounds
            )
            + "]"
        )
        sorted_bounds = sort_array(
            from_json(lit(bounds_json), ArrayType(df.select(*columns).schema))
        )
        is_hot = key_hash.isin(*bounds_by_key)
        slice_index = _count_at_most(
            struct(*columns), sorted_bounds, sum(map(len, bounds_by_key.values()))
        )
        return cls(
            df.withColumn(_SLICE, when(is_hot, slice_index)), keys, order_by, is_hot
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def subgroups(self) -> Self:
        """Move the first sort column into the grouping keys, keeping the same rows and slices."""
        return replace(
            self, _keys=[*self._keys, self._order[0]], _order=self._order[1:]
        )

    def counted(self) -> Self:
        """Deduplicate rows and add a `copies` count, sharing one shuffle with the window functions."""
        return replace(
            self,
            _rows=count_duplicates(
                self._rows.repartition(*self._partition), self._rows.columns
            ),
        )

    def with_columns(self, **functions: SlicedFunction) -> Self:
        partition_cols = self._partition
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {
                name: function.within_slice(window)
                for name, function in functions.items()
            }
        )
        if self._is_hot is None:
            return replace(self, _rows=df)
        df = null_safe_join(
            df, broadcast(self._carries(functions)), partition_cols, "left"
        )
        carry = col(_CARRY)
        combined = {
            name: function.combine(col(name), carry[name])
            for name, function in functions.items()
        }
        return replace(self, _rows=df.withColumns(combined).drop(_CARRY))

    @property
    def _partition(self) -> list[str]:
        return list(self._keys) if self._is_hot is None else [*self._keys, _SLICE]

    def _carries(self, functions: Mapping[str, SlicedFunction]) -> DataFrame:
        """Compute the cross-slice state for each slice of a split group. Returns at most two rows per boundary."""
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry = struct(
            *(
                function.across_slices(window).alias(name)
                for name, function in functions.items()
            )
        )
        is_split = (
            count(_SLICE).over(_frame_up_to(window, Window.unboundedFollowing)) > 1
        )
        return (
            self._rows.filter(self._is_hot)
            .withColumn(_POSITION, struct(*self._order))
            .groupBy(*self._keys, _SLICE)
            .agg(when(is_split, carry).alias(_CARRY))
            .filter(col(_CARRY).isNotNull())
        )


def _frame_up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sample_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, list[str]]:
    """Find frequent keys in a uniform sample and map each key's hash to its sampled rows as JSON."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = int(
        conf.get(SLICE_ROWS_SETTING, str(_SLICE_ROWS_PER_PARTITION * num_partitions))
    )
    row_hash = xxhash64(*df.columns)
    row_json = to_json(
        struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
    hot_keys = (
        df.filter(pmod(row_hash, rows_per_slice) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(min(_SLICES_PER_PARTITION * num_partitions, MAX_SLICES))
        .select(key_hash.alias("key_hash"), row_json.alias("cut"))
        .groupBy("key_hash")
        .agg(collect_list("cut").alias("cuts"))
        .filter(F.size("cuts") >= _HOT_KEY_MIN_SAMPLES)
    )
    return dict(hot_keys.collect())


def _count_at_most(value: Column, sorted_values: Column, size: int) -> Column:
    """Count the elements of `sorted_values` that are less than or equal to `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_values, index + step) <= value, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
