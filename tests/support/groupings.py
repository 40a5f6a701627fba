"""Context managers that record per-task input row counts for `groupBy` and `repartition` calls."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def rows_per_task(*keys):
    """Yield a list that collects each task's input row count for every `groupBy` on the columns named `keys`."""
    row_counts = []
    original_group_by = DataFrame.groupBy

    def group_by_spy(df, *columns):
        if tuple(column for column in columns if isinstance(column, str)) == keys:
            task_ids_df = df.select(spark_partition_id().alias("task"))
            row_counts.extend(
                count
                for _, count in original_group_by(task_ids_df, "task").count().collect()
            )
        return original_group_by(df, *columns)

    with patch.object(DataFrame, "groupBy", group_by_spy):
        yield row_counts


@contextmanager
def rows_sent_per_task():
    """Yield a list that collects the number of rows each task writes to the shuffle for every `repartition`."""
    row_counts = []
    original_repartition = DataFrame.repartition

    def repartition_spy(df, *args):
        task_ids_df = df.select(spark_partition_id().alias("task"))
        row_counts.extend(
            count for _, count in task_ids_df.groupBy("task").count().collect()
        )
        return original_repartition(df, *args)

    with patch.object(DataFrame, "repartition", repartition_spy):
        yield row_counts
