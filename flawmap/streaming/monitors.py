"""Monitoring streams for vulnerable packages and feed health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.broadcasts import prefilter_by_keys
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import union_by_name
from flawmap.functions.feeds import snapshot_etag, is_successful_fetch
from flawmap.operators.packages import count_matching_ranges
from flawmap.plans.exposure import apply_exposure
from flawmap.storage.tables import (
    COUNTED_ATTEMPTS,
    PACKAGE_ALERTS,
    SOURCE_HEALTH,
    VULNERABLE_CPES,
)
from flawmap.storage.warehouse import Transaction, Warehouse
from flawmap.streaming.batches import append_new_rows, start_transactional_stream

# The `source_health` columns that hold a latest non-null value, keyed by the column storing that value's fetch id.
_VALUE_COLUMN_BY_FETCH_ID_COLUMN = {
    "etag_fetch_id": "etag",
    "last_fetch_id": "last_update",
    "success_fetch_id": "last_success_at",
}


def start_package_alerts(
    packages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append one row to `package_alerts` for each package that matches a range currently in `vulnerable_cpes`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ranges_df = prefilter_by_keys(
            txn.before.read_around(VULNERABLE_CPES, batch_df),
            batch_df.select(*PRODUCT_COLUMNS).distinct(),
        )
        vulnerable_df = count_matching_ranges(
            batch_df, ranges_df, "repo", "package_name", "listed_at"
        ).where("range_count > 0")
        append_new_rows(txn, PACKAGE_ALERTS, vulnerable_df)

    return start_transactional_stream(
        packages, warehouse, "package-alerts", process_batch, interval
    )


def start_package_exposure(
    items_df: DataFrame,
    listings_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `package_exposure` from a combined stream of CVE items and package listings; see `apply_exposure`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        apply_exposure(
            txn,
            *(
                batch_df.where(isnotnull(event_type)).select(f"{event_type}.*")
                for event_type in batch_df.columns
            ),
        )

    events_df = union_by_name(
        items_df.select(struct("*").alias("item")),
        listings_df.select(struct("*").alias("listing")),
    )
    return start_transactional_stream(
        events_df, warehouse, "package-exposure", process_batch, interval
    )


def start_source_health(
    attempts_df: DataFrame,
    warehouse: Warehouse,
    sources_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `source_health` from a stream of fetch attempts. `sources_df` provides the initial ETags.

    The query is stateless. Attempts are deduplicated against a range-partitioned table, so a micro-batch reads and
    rewrites only the partitions for its own attempts and feeds, and needs no watermark that would drop late rows.
    """

    def latest_non_null(fetch_id_col: str, value_col: str) -> Column:
        return F.max(when(isnotnull(value_col), struct(fetch_id_col, value_col))).alias(
            f"_{value_col}"
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_attempts_df = materialize(
            append_new_rows(txn, COUNTED_ATTEMPTS, batch_df.distinct())
        )
        updates_df = new_attempts_df.select(
            "url",
            snapshot_etag().alias("etag"),
            col("fetched_at").alias("last_update"),
            when(is_successful_fetch(), col("fetched_at")).alias("last_success_at"),
            lit(1).alias("attempt_count"),
            (~is_successful_fetch()).cast("int").alias("failure_count"),
            *(col("fetch_id").alias(name) for name in _VALUE_COLUMN_BY_FETCH_ID_COLUMN),
        )
        existing_df = union_by_name(
            txn.before.read_around(SOURCE_HEALTH, new_attempts_df),
            sources_df.select("url", "etag"),
        )
        combined_df = union_by_name(
            updates_df,
            existing_df.join(
                new_attempts_df.select("url").distinct(), "url", "left_semi"
            ),
        )
        count_aggs = [
            F.sum(name).alias(name) for name in ("attempt_count", "failure_count")
        ]
        health_df = combined_df.groupBy("url").agg(
            *count_aggs,
            *(
                latest_non_null(*pair)
                for pair in _VALUE_COLUMN_BY_FETCH_ID_COLUMN.items()
            ),
        )
        txn.upsert(
            SOURCE_HEALTH,
            health_df.select(
                "*",
                *(
                    f"_{value_col}.*"
                    for value_col in _VALUE_COLUMN_BY_FETCH_ID_COLUMN.values()
                ),
            ),
        )

    return start_transactional_stream(
        attempts_df, warehouse, "source-health", process_batch, interval
    )
