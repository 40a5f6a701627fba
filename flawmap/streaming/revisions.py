"""Streaming jobs over pre-parsed CVE items.

None of them uses a watermark, because a record may arrive decades late and must still be processed. Deduplication
state lives in warehouse tables rather than a state store, so it survives restarts and never has to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from flawmap.columns import REVISION_KEY_COLUMNS
from flawmap.distributed.broadcasts import broadcast_if_small
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import first_per_key, lookup_join, union_by_name
from flawmap.functions.times import utc_date
from flawmap.operators.items import explode_usable_matches, filter_valid_items
from flawmap.operators.screening import serialize_record
from flawmap.plans.cves import apply_items
from flawmap.plans.options import DEFAULT_OPTIONS, UpdateOptions
from flawmap.storage.tables import PRODUCT_ACTIVITY, PRODUCT_REVISIONS, REVISION_ARCHIVE
from flawmap.storage.warehouse import Transaction, Warehouse
from flawmap.streaming.batches import append_new_rows, start_transactional_stream


def start_item_ingest(
    items: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Merge each micro-batch into `cves`, append to `cpe_updates` and refresh the ranges if anything changed."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        apply_items(txn, batch_df, options)

    return start_transactional_stream(
        items, warehouse, "item-ingest", process_batch, interval
    )


def start_revision_archive(
    items: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append the first valid item of each revision to `revision_archive`, including stale revisions."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = filter_valid_items(batch_df).select(
            *REVISION_KEY_COLUMNS,
            "url",
            "arrival",
            serialize_record(batch_df.columns).alias("record")
        )
        append_new_rows(
            txn,
            REVISION_ARCHIVE,
            first_per_key(valid_df, REVISION_KEY_COLUMNS, "arrival"),
        )

    return start_transactional_stream(
        items, warehouse, "revision-archive", process_batch, interval
    )


def start_product_activity(
    items: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain `product_activity`, the revision and CVE counts per product and modification date."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        matches_df = explode_usable_matches(batch_df).withColumn(
            "activity_date", utc_date("last_modified")
        )
        incoming_df = materialize(
            matches_df.select(*PRODUCT_REVISIONS.columns).distinct()
        )
        affected_keys_df = broadcast_if_small(
            incoming_df.select(*PRODUCT_ACTIVITY.key).distinct()
        )
        candidates_df = txn.before.read_around(PRODUCT_REVISIONS, incoming_df)
        existing_df = lookup_join(
            candidates_df, affected_keys_df, PRODUCT_ACTIVITY.key, "left_semi"
        )
        txn.append(
            PRODUCT_REVISIONS,
            incoming_df.join(existing_df, incoming_df.columns, "left_anti"),
        )

        combined_df = union_by_name(existing_df, incoming_df).distinct()
        counts_df = combined_df.groupBy(*PRODUCT_ACTIVITY.key).agg(
            count("*").alias("revision_count"),
            count_distinct("cve_id").alias("cve_count"),
        )
        txn.upsert(PRODUCT_ACTIVITY, materialize(counts_df))

    return start_transactional_stream(
        items, warehouse, "product-activity", process_batch, interval
    )
