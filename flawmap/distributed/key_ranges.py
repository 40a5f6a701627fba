"""Range partitioning with boundaries that can be reused for later rows.

A range key is a string that encodes several columns. A partitioning is defined by the sorted list of its ranges'
*start keys*, the first of which is empty. Rows with equal leading columns share a key prefix, so they fall into
adjacent ranges regardless of how many there are.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    from_json,
    get,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    unix_date,
    when,
)

from flawmap.distributed.scans import scan, sum_before

# The terminator appended to each encoded column, and the next character in sort order.
_END, _AFTER_END = " ", "!"
# Strings are truncated to keep the start keys small, so values with the same prefix of this length sort as equal.
_MAX_CHARACTERS = 64
# Minimum number of samples per range when choosing split points. Each sample represents a run of adjacent keys.
_RUNS_PER_PIECE = 1000


def _encode_range_key(
    rows: DataFrame, columns: Sequence[str], end: str = _END
) -> Column:
    def encode_column(name: str, dtype: str) -> Column:
        if dtype == "string":
            return left(name, lit(_MAX_CHARACTERS))
        numeric_value = unix_date(name) if dtype == "date" else col(name)
        return lpad(F.hex(numeric_value.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")

    dtypes = [dtype for _, dtype in rows.select(*columns).dtypes]
    encoded_columns = [
        coalesce(encode_column(name, dtype), lit(""))
        for name, dtype in zip(columns, dtypes)
    ]
    return concat(concat_ws(_END, *encoded_columns), lit(end))


def _with_range_search_result(
    rows: DataFrame, name: str, key: Column, start_keys: Sequence[str]
) -> DataFrame:
    """Binary search `start_keys` with one projection per step. Unlike higher-order functions, this uses codegen."""
    split_points = from_json(lit(json.dumps(start_keys[1:])), "array<string>")
    search_df = rows.withColumns({"_sought": key, name: lit(0)})
    for bit in reversed(range((len(start_keys) - 1).bit_length())):
        probe_index = col(name) + 2**bit
        starts_before_key = get(split_points, probe_index - 1) < col("_sought")
        search_df = search_df.withColumn(
            name, when(starts_before_key, probe_index).otherwise(col(name))
        )
    return search_df.drop("_sought")


def with_range_index(
    rows: DataFrame, name: str, columns: Sequence[str], start_keys: Sequence[str]
) -> DataFrame:
    """Add column `name` with the index in `start_keys` of the range that contains each row."""
    return _with_range_search_result(
        rows, name, _encode_range_key(rows, columns, f"{_END}\0"), start_keys
    )


def find_candidate_ranges(
    rows: DataFrame, columns: Sequence[str], start_keys: Sequence[str]
) -> list[str]:
    """Return the start keys of all ranges that may contain a match for `rows` on the leading `columns`."""
    lower_bounds_df = with_range_index(rows, "_first", columns, start_keys)
    bounds_df = _with_range_search_result(
        lower_bounds_df,
        "_last",
        _encode_range_key(rows, columns, _AFTER_END),
        start_keys,
    )
    index_bounds = bounds_df.select("_first", "_last").distinct().collect()
    return sorted(
        {
            start_key
            for low, high in index_bounds
            for start_key in start_keys[low : high + 1]
        }
    )


def compute_split_points(
    rows: DataFrame, columns: Sequence[str], num_ranges: int
) -> list[str]:
    """Return the additional start keys that split `rows` into at most `num_ranges` ranges of roughly equal size.

    Each task sorts its keys locally and samples them at a fixed stride, so shuffle size scales with `num_ranges`.
    """
    row_count = rows.count()
    stride = max(1, row_count // (num_ranges * _RUNS_PER_PIECE))
    sorted_keys_df = rows.select(
        _encode_range_key(rows, columns).alias("key")
    ).sortWithinPartitions("key")
    sampled_keys_df = (
        sorted_keys_df.where(monotonically_increasing_id() % stride == 0)
        .groupBy("key")
        .count()
    )
    range_index = floor(col("before") * stride / row_count * num_ranges).alias("piece")
    start_keys_df = (
        scan(sampled_keys_df, [], ["key"], before=sum_before("count"))
        .groupBy(range_index)
        .agg(F.min("key").alias("key"))
    )
    return [
        row.key
        for row in start_keys_df.where(
            col("piece").between(1, num_ranges - 1)
        ).collect()
    ]
