"""Helpers for streaming queries that commit their micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flawmap.distributed.broadcasts import prefilter_by_keys
from flawmap.distributed.checkpoints import materialize
from flawmap.storage.tables import Table
from flawmap.storage.warehouse import Transaction, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from the warehouse checkpoint `name`.

    With an `interval` such as `"1 minute"`, the query runs until stopped. Otherwise it processes the available
    data and terminates. After a failure, Spark replays the last micro-batch.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def start_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but exactly-once: each batch id is committed atomically with the batch's writes."""
    batch_id_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn:
            if batch_id > txn.marks.get(batch_id_key, -1):
                process_batch(txn, batch_df)
                txn.marks[batch_id_key] = batch_id

    return start_stream(stream_df, warehouse, name, commit_batch, interval)


def append_new_rows(txn: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Append and return the rows of `df` whose key is not yet in the table. `df` must be unique on that key."""
    if txn.before.has(table):
        df = materialize(df)
        existing_df = prefilter_by_keys(
            txn.before.read_around(table, df), df.select(*table.key)
        )
        df = df.join(existing_df, list(table.key), "left_anti")
    txn.append(table, df)
    return df
