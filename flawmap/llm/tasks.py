"""Helpers for running NumPy transforms on bounded-size Arrow batches inside Spark tasks.

A *transform* takes an Arrow batch and yields output batches, each a mapping from column names to arrays.
Columns missing from an output batch are filled with nulls.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawmap.distributed.shipping import distribute_package
from flawmap.llm.ragged import sizes_to_offsets, run_offsets

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]
BatchTransform = Callable[[pa.RecordBatch], Iterable[ColumnBatch]]

# Small enough that the arrays derived from this much text fit in the CPU cache.
SLICE_BYTES = 256 << 10


def split_by_bytes(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most `max_bytes` of string and binary data, excluding each slice's last row."""
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(row_sizes)[:-1] // max_bytes)
    ):
        yield batch[start:end]


def split_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with equal values in the integer columns `keys`."""
    for start, end in pairwise(_group_offsets(batch, keys)):
        yield batch[start:end]


def map_slices(
    df: DataFrame, transform: BatchTransform, schema: str, max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `transform` to each slice produced by `split_by_bytes`, without a shuffle."""
    return _map_in_arrow(
        df,
        lambda batches: (
            chunk for batch in batches for chunk in split_by_bytes(batch, max_bytes)
        ),
        transform,
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: BatchTransform,
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition by the integer columns `keys`, and apply `transform` to sorted batches of one or more complete groups.

    Each group is held in memory, so the caller must bound its size.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return _map_in_arrow(
        sorted_df,
        lambda batches: _align_batches_to_groups(batches, keys),
        transform,
        schema,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _map_in_arrow(
    df: DataFrame,
    rebatch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            for output in transform(batch):
                if size := len(next(iter(output.values()))):
                    yield pa.record_batch(
                        [
                            _to_arrow_array(output.get(field.name), field.type, size)
                            for field in arrow_schema
                        ],
                        arrow_schema,
                    )

    return df.mapInArrow(process_partition, schema)


def _to_arrow_array(
    values: np.ndarray | pa.Array | list | None, dtype: pa.DataType, size: int
) -> pa.Array:
    if values is None:
        return pa.nulls(size, dtype)
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in keys))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Re-split batches on group boundaries. Only groups that span multiple input batches are copied."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        offsets = _group_offsets(batch, keys)
        if pending and all(batch[name][0] == pending[0][name][0] for name in keys):
            pending.append(batch[: offsets[1]])
            offsets = offsets[1:]
        if len(offsets) > 1:
            if pending:
                yield pa.concat_batches(pending)
            if len(offsets) > 2:
                yield batch[offsets[0] : offsets[-2]]
            pending = [batch[offsets[-2] :]]
    if pending:
        yield pa.concat_batches(pending)
