"""Replay archived rows through a streaming job in several deliveries, for backfills and testing.

The query is restarted for each delivery, so every batch after the first also resumes from a checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, percentile_approx, rand, unix_micros
from pyspark.sql.streaming import StreamingQuery

from flawmap.distributed.checkpoints import new_scratch_path
from flawmap.distributed.rows import union_by_name
from flawmap.filesystem import HadoopDirectory

DEFAULT_DELIVERIES = 3


def _compute_split_bounds(df: DataFrame, order: str, num_parts: int) -> list[int]:
    """Return upper bounds that split the integer column `order` into at most `num_parts` similarly sized parts.

    The last part has no bound. Two distinct values are enough to give at least two parts, regardless of skew.
    """
    percentiles = [part / num_parts for part in range(1, num_parts + 1)]
    quantiles, min_value, max_value = df.agg(
        percentile_approx(order, percentiles), F.min(order), F.max(order)
    ).first()
    if min_value == max_value:
        return []
    return sorted(
        {min(max(quantile, min_value), max_value - 1) for quantile in quantiles[:-1]}
    )


def _part_number(order: str, upper_bounds: list[int]) -> Column:
    return sum(((col(order) > bound).cast("int") for bound in upper_bounds), lit(0))


def split_deliveries(
    df: DataFrame, order: str, num_parts: int = DEFAULT_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into at most `num_parts` similarly sized parts, ascending by `order`. Ties stay in the same part."""
    parts = []
    for bound in _compute_split_bounds(df, order, num_parts):
        parts.append(df.where(col(order) <= bound))
        df = df.where(col(order) > bound)
    return [*parts, df]


def replay_rows(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    order: str | None = None,
    num_parts: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay `df` through a file source one part at a time, running `start_query` to completion for each part.

    Parts are delivered in ascending `order`. If it is omitted, rows are assigned to parts at random, which
    simulates late data and duplicates that span batches.
    """
    part_number = (
        _part_number(order, _compute_split_bounds(df, order, num_parts))
        if order
        else floor(rand(seed=0) * num_parts)
    )
    _replay_tables([df.withColumn("part", part_number)], start_query, num_parts)


def replay_by_event_time(
    inputs: Sequence[tuple[DataFrame, str]],
    start_query: Callable[..., StreamingQuery],
    num_parts: int = DEFAULT_DELIVERIES,
) -> None:
    """Like `replay_rows` for several (DataFrame, event-time column) pairs, all split at the same time boundaries."""
    timestamped_dfs = [
        df.withColumn("_clock", unix_micros(time_col)) for df, time_col in inputs
    ]
    part_number = _part_number(
        "_clock",
        _compute_split_bounds(
            union_by_name(*(df.select("_clock") for df in timestamped_dfs)),
            "_clock",
            num_parts,
        ),
    )
    _replay_tables(
        [df.withColumn("part", part_number).drop("_clock") for df in timestamped_dfs],
        start_query,
        num_parts,
    )


def _replay_tables(
    dfs: Sequence[DataFrame], start_query: Callable[..., StreamingQuery], num_parts: int
) -> None:
    spark = dfs[0].sparkSession
    folders = [HadoopDirectory(spark, new_scratch_path(spark, "replay")) for _ in dfs]
    streams = []
    for df, folder in zip(dfs, folders):
        df.write.partitionBy("part").parquet(folder.path("pending"))
        folder.make("inbox")
        streams.append(
            spark.readStream.schema(df.drop("part").schema).parquet(
                folder.path("inbox/*")
            )
        )
    for part_number in range(num_parts):
        pending_folders = [
            folder for folder in folders if folder.exists(f"pending/part={part_number}")
        ]
        for folder in pending_folders:
            folder.publish(f"pending/part={part_number}", f"inbox/{part_number}")
        if pending_folders:
            start_query(*streams).awaitTermination()
