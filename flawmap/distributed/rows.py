"""Projection, aggregation and join helpers shared across the library."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, min_by, struct, xxhash64

TASK_ROWS_SETTING = "spark.flawmap.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that uses it. It cannot push a filter through
    a generator, so the columns are produced by a single-row generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Each task shuffles at most one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `rows` to a lookup table, tolerating arbitrary key skew in `rows`.

    Adaptive query execution broadcasts `lookup_df` if its runtime size allows, and otherwise splits skewed
    partitions of `rows` across tasks. It only splits when both sides come directly from a shuffle and no
    downstream operator depends on the partitioning, which is not the case when an adjacent step groups by the
    same keys. Adding a hash of the keys as an extra join key gives the join its own partitioning.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def spread(rows: DataFrame, row_count: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into enough partitions to hold about `row_count` rows at the target rows per task.

    Spark sizes tasks by their input. When a join or generator then fans out, the task has to hold all the resulting
    rows, whether it aggregates them or sorts them for a shuffle. Call this before the fan-out with the expected output
    row count, and again before an aggregation whose grouping keys include `keys`.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, 1 + row_count // rows_per_task),
        *keys,
    )


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in `other_df`, using null-safe equality."""
    other_keys = other_df.select(*(col(name).alias(f"_taken_{name}") for name in keys))
    return rows.join(
        other_keys,
        expr(" AND ".join(f"{name} <=> _taken_{name}" for name in keys)),
        "left_anti",
    )


def overlay(rows: DataFrame, updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates_df` into `rows`, replacing rows with matching keys."""
    return null_safe_anti_join(rows, updates_df, keys).unionByName(
        updates_df.select(*rows.columns)
    )


def compute_net_changes(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys added or removed, based on the sum of `step` (+1 if present now, -1 if present before)."""
    net_df = (
        deltas_df.groupBy(*keys).agg(F.sum("step").alias("step")).where("step != 0")
    )
    return net_df.selectExpr(*keys, "if(step > 0, 'added', 'removed') AS change_kind")
