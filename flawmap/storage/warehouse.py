"""Parquet tables with atomic multi-table commits.

Data files are immutable: Spark writes every change to a new folder. A numbered manifest under `_commits` lists
the folders of each table, and changes become visible to readers only when the next manifest is published. A job
that fails before that point leaves the tables unchanged.

Tables are range-partitioned on their sort columns, and a partition that exceeds a size threshold is split before
the commit. A batch therefore reads and rewrites roughly the same amount of data regardless of table size.

The file system must support atomic renames. A warehouse supports one writer at a time: a commit fails if another
writer has committed first.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flawmap.distributed.jobs import run_concurrently
from flawmap.distributed.key_ranges import (
    compute_split_points,
    find_candidate_ranges,
    with_range_index,
)
from flawmap.distributed.rows import overlay
from flawmap.filesystem import HadoopDirectory
from flawmap.storage.tables import Table

_LOG = logging.getLogger(__name__)

# Target partition size. A partition is split into partitions of this size once it exceeds twice the target.
PARTITION_BYTES_SETTING = "spark.flawmap.table.partitionBytes"
_DEFAULT_PARTITION_BYTES = 4 << 20
# A partition with more folders than this is compacted into a single folder.
_MAX_FOLDERS = 16

_PARTITION_COLUMN = "part"


class PartitionChunk(NamedTuple):
    """A `folder` holding `size` bytes of the partition whose lower bound is `start`."""

    start: str
    folder: str
    size: int


@dataclass(frozen=True)
class Snapshot:
    """All tables as of one commit, plus the progress markers (`marks`) recorded by jobs."""

    warehouse: "Warehouse"
    version: int
    layouts: dict[str, list[PartitionChunk]]
    marks: dict[str, int]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.layouts

    def layout(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[PartitionChunk]:
        """Return the chunks of the table, or of the given partitions. They change whenever rows are written."""
        partition_filter = None if partitions is None else set(partitions)
        return [
            chunk
            for chunk in self.layouts.get(table.name, [])
            if partition_filter is None or chunk.start in partition_filter
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partitions in sorted order, each identified by its lower bound."""
        return sorted({"", *(chunk.start for chunk in self.layout(table))})

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the partitions that may contain rows of `df`, pruning on the leading sort columns present in `df`."""
        lower_bounds = self.partitions(table)
        prefix_columns = list(takewhile(df.columns.__contains__, table.sorted_by))
        return (
            find_candidate_ranges(df, prefix_columns, lower_bounds)
            if prefix_columns and len(lower_bounds) > 1
            else lower_bounds
        )

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The result is empty if the table does not exist."""
        return self.warehouse.read_folders(
            [chunk.folder for chunk in self.layout(table, partitions)], table.ddl
        )

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions of `table` that may contain rows of `df`."""
        return self.read(table, self.partitions_of(table, df))


class Transaction:
    """Staged writes, at most one per table, based on the snapshot `before`."""

    def __init__(self, before: Snapshot) -> None:
        self.before = before
        self.marks = dict(before.marks)
        self.writes: dict[str, tuple[Table, list[PartitionChunk], DataFrame]] = {}

    def will_have(self, table: Table) -> bool:
        """Return whether the table will exist once the staged writes are committed."""
        return table.name in self.writes or self.before.has(table)

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given `partitions`, with `df`."""
        if table.name in self.writes:
            raise ValueError(f"{table.name} is changed twice in one transaction")
        replaced_chunks = set(self.before.layout(table, partitions))
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )
        self.writes[table.name] = (
            table,
            [
                chunk
                for chunk in self.before.layout(table)
                if chunk not in replaced_chunks
            ],
            typed_df,
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, leaving existing rows unchanged."""
        self.replace(table, df, [])

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` on the table's key, rewriting only the affected partitions."""
        affected_partitions = self.before.partitions_of(table, df)
        self.replace(
            table,
            overlay(self.before.read(table, affected_partitions), df, table.key),
            affected_partitions,
        )


class Warehouse:
    """The output tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopDirectory(spark, root)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). Version 0 is the empty warehouse."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.root.read_text(_commit_path(version)))
        layouts = {
            name: [PartitionChunk(*chunk) for chunk in chunks]
            for name, chunks in manifest["tables"].items()
        }
        return Snapshot(self, version, layouts, manifest["marks"])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes, then run them concurrently and commit on exit. Nothing is committed on failure."""
        txn = Transaction(self.snapshot())
        yield txn
        if txn.writes or txn.marks != txn.before.marks:
            self._commit(txn)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, kept inside the warehouse so it always stays with the tables."""
        return self.root.path(f"_streams/{name}")

    def read_folders(self, folders: list[str], ddl: str) -> DataFrame:
        """Read the given warehouse folders. An empty list gives an empty DataFrame."""
        return self.root.read_parquet(folders, ddl)

    def write_folder(self, folder: str, df: DataFrame) -> None:
        """Write `df` to a new folder with one subfolder per partition. Readers cannot see it until it is committed."""
        df.write.partitionBy(_PARTITION_COLUMN).parquet(self.root.path(folder))

    def _write(
        self, table: Table, df: DataFrame, lower_bounds: list[str]
    ) -> list[PartitionChunk]:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        partitioned_df = df.withColumn(_PARTITION_COLUMN, lit(0))
        if len(lower_bounds) > 1:
            partitioned_df = with_range_index(
                df, _PARTITION_COLUMN, table.sorted_by, lower_bounds
            )
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        self.write_folder(folder, partitioned_df)
        partition_paths = [
            f"{folder}/{entry}"
            for entry in self.root.names(folder)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return [
            PartitionChunk(
                lower_bounds[int(path.rpartition("=")[2])], path, self.root.size(path)
            )
            for path in partition_paths
        ]

    def _store(
        self,
        lower_bounds: list[str],
        table: Table,
        retained_chunks: list[PartitionChunk],
        df: DataFrame,
    ) -> list[PartitionChunk]:
        """Write `df` alongside `retained_chunks`, then split or compact the affected partitions as needed."""
        new_chunks = self._write(table, df, lower_bounds)
        layout = sorted(retained_chunks + new_chunks)
        partition_sizes = Counter()
        folder_counts = Counter()
        for chunk in layout:
            partition_sizes[chunk.start] += chunk.size
            folder_counts[chunk.start] += 1
        target_bytes = int(
            self.spark.conf.get(PARTITION_BYTES_SETTING, str(_DEFAULT_PARTITION_BYTES))
        )
        fragmented = {
            chunk.start
            for chunk in new_chunks
            if folder_counts[chunk.start] > _MAX_FOLDERS
        }
        oversized = {
            chunk.start
            for chunk in new_chunks
            if partition_sizes[chunk.start] > 2 * target_bytes and table.sorted_by
        }

        staged_snapshot = Snapshot(self, 0, {table.name: layout}, {})
        num_partitions = (
            sum(partition_sizes[start] for start in oversized) // target_bytes
        )
        split_points = (
            compute_split_points(
                staged_snapshot.read(table, oversized), table.sorted_by, num_partitions
            )
            if oversized
            else []
        )
        if not (to_rewrite := fragmented | oversized if split_points else fragmented):
            return layout
        rewritten_chunks = self._write(
            table,
            staged_snapshot.read(table, to_rewrite),
            sorted({*lower_bounds, *split_points}),
        )
        return sorted(
            rewritten_chunks
            + [chunk for chunk in layout if chunk.start not in to_rewrite]
        )

    def _commit(self, txn: Transaction) -> None:
        write_jobs = [
            partial(self._store, txn.before.partitions(write[0]), *write)
            for write in txn.writes.values()
        ]
        layouts = txn.before.layouts | dict(
            zip(txn.writes, run_concurrently(self.spark, *write_jobs))
        )
        temp_path = f"_commits/draft-{uuid.uuid4().hex}"
        self.root.write_text(
            temp_path, json.dumps({"tables": layouts, "marks": txn.marks})
        )
        self.root.publish(temp_path, _commit_path(txn.before.version + 1))
        _LOG.info(
            "commit %d changed %s",
            txn.before.version + 1,
            ", ".join(txn.writes) or "no table",
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, stride = 0, 1
        while stride:
            if self.root.exists(_commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _commit_path(version: int) -> str:
    return f"_commits/{version:010}.json"
