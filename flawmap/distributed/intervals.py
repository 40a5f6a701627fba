"""Point-in-interval operations that avoid a range join.

A *point* has a `position`. A *span* is a half-open interval with `opens` and `closes` of the same type, and
contains the points in its group where `opens <= position < closes`. A range join would cost O(points * spans)
per group; these functions cost roughly O(points + spans).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import union_by_name
from flawmap.distributed.scans import scan, sum_before


def count_covering_intervals(
    points: DataFrame, by: Sequence[str], **span_sets: DataFrame
) -> DataFrame:
    """Add one column per span set, named after its keyword, with the number of spans that contain each point.

    Uses a sweep line: a running sum over positions adds 1 where a span opens and subtracts 1 where it closes.
    """
    endpoints = expr(
        "inline(array(named_struct('at', opens, 'step', 1), named_struct('at', closes, 'step', -1)))"
    )
    delta_dfs = [
        spans.where("opens < closes").select(
            *by, endpoints.alias("position", f"_step_{name}")
        )
        for name, spans in span_sets.items()
    ]
    delta_columns = [f"_step_{name}" for name in span_sets]
    net_deltas_df = (
        union_by_name(*delta_dfs)
        .groupBy(*by, "position")
        .agg(*(F.sum(column).alias(column) for column in delta_columns))
    )

    # Deltas have a null _point, so they sort first at their position. The hash lets tied points span partitions.
    events_df = union_by_name(
        points.withColumn("_point", xxhash64(*points.columns)), net_deltas_df
    )
    running_sums = {
        name: sum_before(column) for name, column in zip(span_sets, delta_columns)
    }
    counts_df = scan(events_df, by, ["position", "_point"], **running_sums)
    return counts_df.where("_point IS NOT NULL").drop("_point", *delta_columns)


def into_blocks(
    points: DataFrame, spans: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Rewrite interval containment as an equi-join, for non-invertible aggregates such as max.

    Returns both inputs with a `block` column and O(log n) rows per input row. A span contains a point if and
    only if they share a block within their group, and they share at most one. Aggregate one side by block,
    then join the result to the other side. Identical spans are deduplicated.

    The points in a group are numbered from 1, and the blocks are the nodes of a segment tree over those
    numbers: block `index` at `level` covers the numbers where `number >> level == index`.
    """
    point_columns = [name for name in points.columns if name not in by]
    span_columns = [name for name in spans.columns if name not in by]
    events_df = union_by_name(
        points.select(
            *by,
            "position",
            struct(*point_columns).alias("point"),
            lit(1).alias("is_point"),
        ),
        spans.where("opens < closes").select(
            *by,
            explode(array("opens", "closes")).alias("position"),
            struct(*span_columns).alias("span"),
            lit(0).alias("is_point"),
        ),
    ).withColumn("spread", xxhash64("point", "span"))
    counts_df = scan(
        events_df,
        by,
        ["position", "is_point", "spread"],
        points_before=sum_before("is_point"),
    )
    numbered_df = materialize(
        counts_df.select(
            *by, "point", "span", (col("points_before") + 1).alias("number")
        )
    )

    point_blocks_df = (
        numbered_df.where("point IS NOT NULL")
        .withColumn("level", _explode_levels(col("number")))
        .select(*by, "point.*", _block_id("shiftright(number, level)"))
    )
    # At each level, keep only a span's outermost blocks, and only if their sibling is not also inside the span.
    span_blocks_df = (
        numbered_df.where("span IS NOT NULL")
        .groupBy(*by, "span")
        .agg(F.min("number").alias("first"), F.max("number").alias("beyond"))
        .where("first < beyond")
        .withColumn("level", _explode_levels(col("beyond") - col("first")))
        .withColumn("low", expr("shiftright(first - 1, level) + 1"))
        .withColumn("high", expr("shiftright(beyond, level) - 1"))
        .where("low <= high")
        .withColumn(
            "index",
            expr(
                "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 0, high, NULL)))"
            ),
        )
        .where("index IS NOT NULL")
        .select(*by, "span.*", _block_id("index"))
    )
    return point_blocks_df, span_blocks_df


def _explode_levels(width: Column) -> Column:
    """Generate one row for each tree level whose block size is at most `width`."""
    return explode(sequence(lit(0), length(F.bin(width)) - 1))


def _block_id(index_expr: str) -> Column:
    """Encode a block as a single integer: its index, followed by a 1 bit and `level` 0 bits."""
    return expr(f"shiftleft(2 * {index_expr} + 1, level)").alias("block")
