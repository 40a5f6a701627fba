"""Spark session setup tuned for this library. The tuning is optional and does not affect results."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming jobs checkpoint in every batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch generates more classes than the default codegen cache holds, forcing recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("flawmap").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus the given SQL overrides, leaving `spark` unchanged."""
    session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in runtime_overrides:
        # A builder may have added application-level settings, which cannot be modified per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
