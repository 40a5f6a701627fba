"""Skew-tolerant running aggregates (prefix scans) over groups of any size.

A window function processes each group in a single task. `scan` instead range-partitions every large group into
slices, using sampled boundaries. It runs a window over each slice and combines the result with the totals of
the preceding slices. Sampling only affects load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from flawmap.distributed.checkpoints import materialize_and_count
from flawmap.functions.arrays import bind_once

# Groups up to this many rows are never split.
MIN_SLICE_ROWS_SETTING = "spark.flawmap.scan.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Slices are hash-partitioned across tasks, which is only balanced if each task gets several.
_SLICES_PER_TASK = 8

# These cap the size of the sample, the boundary list and the broadcast totals, regardless of input size.
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class ScanAggregate:
    """An aggregate over `value`, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> ScanAggregate:
    """Sum `value` over the preceding rows, giving 0 if there are none."""
    return ScanAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def count_before() -> ScanAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> ScanAggregate:
    """Take the maximum non-null `value` over the preceding rows."""
    return ScanAggregate(value, F.max, greatest)


def min_before(value: Column | str) -> ScanAggregate:
    """Take the minimum non-null `value` over the preceding rows."""
    return ScanAggregate(value, F.min, least)


def scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    **folds: ScanAggregate,
) -> DataFrame:
    """Add one column per aggregate in `folds`, computed over the preceding rows of the same group.

    `by` may be empty, and null is a valid group key. Rows that tie in `order` stay in the same slice, so `order`
    should be unique or nearly unique within a group. The input is checkpointed and counted eagerly.
    """
    if not by:
        return scan(
            rows.withColumn("_all", lit(0)), ["_all"], order, descending, **folds
        ).drop("_all")

    rows, row_count = materialize_and_count(rows)
    boundaries = _choose_slice_boundaries(rows, row_count, by, order)
    if boundaries is None:
        null_totals = {name: lit(None) for name in folds}
        return _apply_scan_aggregates(
            rows, _preceding_rows_window(by, order, descending), folds, null_totals
        )

    sliced_df = rows.withColumn(
        "_slice", when(boundaries.apply_to_row, boundaries.count_below_row).otherwise(0)
    )
    totals_df = _aggregate_preceding_slices(
        sliced_df.where(boundaries.apply_to_row), by, descending, folds
    )
    join_condition = [
        col("_carry")[name].eqNullSafe(col(name)) for name in ["_slice", *by]
    ]
    joined = sliced_df.join(broadcast(totals_df), join_condition, "left")
    preceding_totals = {name: col("_carry._totals")[name] for name in folds}
    return _apply_scan_aggregates(
        joined,
        _preceding_rows_window([*by, "_slice"], order, descending),
        folds,
        preceding_totals,
    ).drop("_slice", "_carry")


def _preceding_rows_window(
    by: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    direction = desc if descending else asc
    return (
        Window.partitionBy(*by)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_scan_aggregates(
    rows: DataFrame,
    window: WindowSpec,
    folds: dict[str, ScanAggregate],
    preceding_totals: dict[str, Column],
) -> DataFrame:
    partials = {
        name: agg.aggregate(agg.value).over(window) for name, agg in folds.items()
    }
    return rows.withColumns(
        {
            name: agg.combine(partials[name], preceding_totals[name])
            for name, agg in folds.items()
        }
    )


def _aggregate_preceding_slices(
    sliced_df: DataFrame,
    by: Sequence[str],
    descending: bool,
    folds: dict[str, ScanAggregate],
) -> DataFrame:
    """For each slice, aggregate the preceding slices of its group. Returns at most two rows per boundary."""
    slice_aggs = [agg.aggregate(agg.value).alias(name) for name, agg in folds.items()]
    window = _preceding_rows_window(by, ["_slice"], descending)
    preceding_totals = struct(
        *(agg.aggregate(name).over(window).alias(name) for name, agg in folds.items())
    )
    totals_df = sliced_df.groupBy(*by, "_slice").agg(*slice_aggs)
    return totals_df.select(
        struct(*by, "_slice", preceding_totals.alias("_totals")).alias("_carry")
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Expressions for whether a row's group is split and, if so, how many boundaries sort before the row."""

    apply_to_row: Column
    count_below_row: Column


def _choose_slice_boundaries(
    rows: DataFrame, row_count: int, by: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Place a boundary after every full slice within a single group. Return None if no group is large enough."""
    min_slice_rows = int(
        rows.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    if row_count <= min_slice_rows:
        return None

    target_slices = min(
        _MAX_SLICES,
        _SLICES_PER_TASK
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    rows_per_slice = max(min_slice_rows, row_count // target_slices)
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_schema = rows.select(*by, *order).schema.toNullable()
    sort_key = struct(*by, *order).cast(key_schema)

    def hash_group(key: Column) -> Column:
        return xxhash64(*(key[name] for name in by))

    def is_slice_boundary(key: Column, index: Column) -> Column:
        return (
            (index > 0)
            & (index % step == 0)
            & (hash_group(key) == hash_group(get("points", index - step)))
        )

    boundaries_json, group_hashes = (
        rows.sample(step / rows_per_slice, seed=0)
        .agg(sort_array(collect_list(sort_key)).alias("points"))
        .select(F.filter("points", is_slice_boundary).alias("cuts"))
        .select(to_json("cuts"), array_distinct(transform("cuts", hash_group)))
        .collect()[0]
    )
    if not group_hashes:
        return None
    boundary_keys = sort_array(from_json(lit(boundaries_json), ArrayType(key_schema)))
    return _SliceBoundaries(
        xxhash64(*by).isin(group_hashes), search_sorted(sort_key, boundary_keys)
    )


def search_sorted(value: Column, sorted_array: Column) -> Column:
    """Count the elements of a constant, sorted array that are less than `value`, using binary search."""
    powers_of_two = expr(
        f"array({', '.join(str(2**bit) for bit in range(29, -1, -1))})"
    )
    strides = F.slice(
        powers_of_two, -length(F.bin(size(sorted_array))), size(powers_of_two)
    )

    def search(target: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            return when(
                get(sorted_array, offset + stride - 1) < target, offset + stride
            ).otherwise(offset)

        return F.aggregate(strides, lit(0), advance)

    return bind_once(value, search)
