"""Checkpointing of intermediate results to storage that survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flawmap.filesystem import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flawmap-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = f"file://{_get_process_temp_dir().name}"
    if not (sc.getCheckpointDir() or "").startswith(
        HadoopDirectory(spark, checkpoint_dir).uri
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Use this for results that are read repeatedly or built iteratively.

    Small partitions are coalesced so that one task reads several checkpoint files, as in a regular file scan.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = df.checkpoint()
    rdd = checkpointed_df._jdf.logicalPlan().rdd()
    min_partitions = max(spark.sparkContext.defaultParallelism, 2)
    if rdd.getNumPartitions() <= min_partitions:
        return checkpointed_df
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return checkpointed_df.coalesce(
        max(
            min_partitions,
            HadoopDirectory(spark, rdd.getCheckpointFile().get()).size(".")
            // max_partition_bytes,
        )
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, which is collected while the checkpoint is written."""
    observed_df = df.observe("pinned", count(lit(1)))
    checkpointed_df = materialize(observed_df)
    # An `Observation` would block on an event that may be dropped under load. Plans found to be empty have no metric.
    metric = observed_df._jdf.queryExecution().observedMetrics().get("pinned")
    return checkpointed_df, (
        metric.get().getLong(0) if metric.isDefined() else checkpointed_df.count()
    )
