"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it inside a lambda."""
    return transform(array(value), func)[0]


def length(values: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(values, array())


def total_length(arrays: Column) -> Column:
    """Count the elements in an array of arrays, treating null arrays as empty."""
    return aggregate(
        empty_if_null(arrays), lit(0), lambda acc, values: acc + length(values)
    )


def sorted_distinct(values: Column | str) -> Column:
    """Sort and deduplicate an array. Unlike `array_distinct`, this is not quadratic on structs.

    Keep the structs flat: Spark compares nested structs much more slowly inside array functions.
    """
    return bind_once(
        sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, index: ~value.eqNullSafe(get(sorted_values, index - 1)),
        ),
    )


def value_counts(labels: Column) -> Column:
    """Return one `(label, occurrences)` struct per distinct element of a low-cardinality array."""

    def count_occurrences(values: Column) -> Column:
        return transform(
            array_distinct(values),
            lambda label: struct(
                label.alias("label"),
                (size(values) - size(array_remove(values, label))).alias("occurrences"),
            ),
        )

    return bind_once(labels, count_occurrences)
