"""The landing zone, where a downloader writes gzip files and its fetch log for the update jobs to ingest.

    files/<delivery>/*.json.gz      CVE feed files (.xml.gz for the dictionary)
    records/<delivery>/*.parquet    metadata: one row per file and one per fetch attempt, including failed attempts
    published/<delivery>            a marker file containing the delivery name

A delivery becomes visible only when its marker is published with an atomic rename. A snapshot's files and its
fetch attempt therefore appear together or not at all, and any number of downloaders can write concurrently.
Jobs select files by their metadata, and only the selected files are opened, on the executors.
"""

import gzip
import time
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit
from pyspark.sql.types import StructType

from flawmap.columns import FETCH_COLUMNS
from flawmap.distributed.rows import union_by_name
from flawmap.distributed.shipping import distribute_package
from flawmap.filesystem import HadoopDirectory
from flawmap.functions import feeds
from flawmap.functions.feeds import PLAIN_NAMES, SUFFIXES, FeedNames
from flawmap.sources.archive import DOCUMENT_SCHEMA, FETCH_SCHEMA, SCHEMAS
from flawmap.sources.downloads import RECORDS_PER_PART, split_download
from flawmap.sources.packed import (
    CORRUPT_FILE_ERRORS,
    resolve_uri,
    repartition_files,
    unpack_bodies,
)

_FILE_COLUMNS = ["source_type", "file_id", *FETCH_COLUMNS]
_FILE_SCHEMA = f"source_type string, file_id bigint, {FETCH_SCHEMA}, path string"
_RECORD_SCHEMA = f"{_FILE_SCHEMA}, http_status int, etag string"


class LandingZone:
    """A directory of raw feed files. The file system must support atomic renames."""

    def __init__(
        self, spark: SparkSession, root: str, names: FeedNames = PLAIN_NAMES
    ) -> None:
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self.names = names
        self.root.make("published")
        distribute_package(spark)

    def deliver(self, documents_df: DataFrame, source_type: str) -> None:
        """Write each row (`file_id`, fetch columns, `body`) as a gzip file on the executors and publish the files."""
        delivery = self._open_delivery()
        typed_df = documents_df.to(StructType.fromDDL(DOCUMENT_SCHEMA)).withColumn(
            "source_type", lit(source_type)
        )
        bodies_df = typed_df.select(*_FILE_COLUMNS, col("body").cast("binary"))
        files_df = bodies_df.mapInArrow(
            partial(_write_documents, self.root.uri, delivery), _FILE_SCHEMA
        )
        self._publish(
            delivery, files_df.groupBy(*_FILE_COLUMNS).agg(F.min("path").alias("path"))
        )

    def deliver_downloads(
        self, attempts_df: DataFrame, part_size: int = RECORDS_PER_PART
    ) -> None:
        """Publish fetch attempts together with their snapshots, the gzip files referenced by `download` (if any).

        Each download is split into files of `part_size` records as it is read, with sequential ids starting at the
        fetch id. A corrupt download is published as a single empty file so that it is reported as corrupt.
        """
        delivery = self._open_delivery()
        snapshots_df = attempts_df.where(
            (col("http_status") == feeds.HTTP_OK) & isnotnull("download")
        )
        downloads_df = snapshots_df.withColumns(
            {"source_type": feeds.source_type(), "file_id": col("fetch_id")}
        )
        write_partition = partial(_write_downloads, self.root.uri, delivery, part_size)
        files_df = downloads_df.select(*_FILE_COLUMNS, "download").mapInArrow(
            write_partition, _FILE_SCHEMA
        )
        self._publish(delivery, union_by_name(files_df, _to_fetch_log(attempts_df)))

    def log_attempts(self, attempts_df: DataFrame) -> None:
        """Append attempts (fetch columns, `http_status`, `etag`) to the fetch log."""
        self._publish(self._open_delivery(), _to_fetch_log(attempts_df))

    def follow(self, max_deliveries: int | None = None) -> DataFrame:
        """Return a stream of `delivery` names, oldest first, with at most `max_deliveries` per micro-batch."""
        # With the default maxFileAge, Spark skips files that are a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_deliveries:
            reader = reader.option("maxFilesPerTrigger", max_deliveries)
        return reader.text(self.root.path("published")).toDF("delivery")

    def attempts(self, deliveries: Iterable[str] | None = None) -> DataFrame:
        """Return the fetch attempts in the given deliveries (default: all)."""
        return _to_fetch_log(self._records(deliveries).where("path IS NULL"))

    def files(self, deliveries: Iterable[str] | None = None) -> DataFrame:
        """Return `source_type`, `file_id`, fetch columns and `path` for each file in `deliveries` (default: all)."""
        full_path = concat(lit(self.root.path("")), "path")
        return (
            self._records(deliveries)
            .where("path IS NOT NULL")
            .select(*_FILE_COLUMNS, full_path.alias("path"))
        )

    def documents(self, source_type: str) -> DataFrame:
        """Read all files of the given source type with `read_bodies`."""
        return read_bodies(self.files().where(col("source_type") == source_type))

    def _records(self, deliveries: Iterable[str] | None) -> DataFrame:
        delivery_names = (
            self.root.names("published") if deliveries is None else deliveries
        )
        return self.root.read_parquet(
            [f"records/{name}" for name in delivery_names], _RECORD_SCHEMA
        )

    def _open_delivery(self) -> str:
        delivery = f"{time.time_ns()}-{uuid.uuid4().hex}"
        self.root.make(f"files/{delivery}")
        return delivery

    def _publish(self, delivery: str, metadata_df: DataFrame) -> None:
        metadata_df.write.parquet(self.root.path(f"records/{delivery}"))
        self.root.write_text(f"records/{delivery}/_name", delivery)
        self.root.publish(f"records/{delivery}/_name", f"published/{delivery}")


def read_bodies(files_df: DataFrame) -> DataFrame:
    """Read the gzip file at each `path`, returning `file_id`, fetch columns and `body` (null for corrupt files)."""
    distribute_package(files_df.sparkSession)
    return repartition_files(
        files_df.select("file_id", *FETCH_COLUMNS, "path")
    ).mapInArrow(unpack_bodies, DOCUMENT_SCHEMA)


def _to_fetch_log(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.to(StructType.fromDDL(SCHEMAS["fetch_log"]))


def _write_file(root: str, delivery: str, source_type: str, body: bytes) -> str:
    """Compress `body` into a uniquely named file, so that two task attempts never write to the same path."""
    relative_path = f"files/{delivery}/{uuid.uuid4().hex}{SUFFIXES[source_type]}"
    fs, path = resolve_uri(f"{root}/{relative_path}")
    with fs.open_output_stream(path, compression=None) as stream:
        stream.write(gzip.compress(body, compresslevel=1, mtime=0))
    return relative_path


def _write_documents(
    root: str, delivery: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = zip(batch["source_type"].to_pylist(), batch["body"])
        paths = [
            _write_file(root, delivery, source_type, body.as_py() or b"")
            for source_type, body in documents
        ]
        yield batch.drop_columns("body").append_column(
            "path", pa.array(paths, pa.string())
        )


def _write_downloads(
    root: str, delivery: str, part_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, download in enumerate(
            batch.select(["source_type", "file_id", "download"]).to_pylist()
        ):
            write_part = partial(_write_file, root, delivery, download["source_type"])
            fs, path = resolve_uri(download["download"])
            with fs.open_input_stream(path, compression=None) as stream:
                try:
                    paths = [
                        write_part(part)
                        for part in split_download(
                            stream, download["source_type"], part_size
                        )
                    ]
                except CORRUPT_FILE_ERRORS:
                    paths = [write_part(b"")]
            metadata = (
                batch.drop_columns("download")
                .take([row_index] * len(paths))
                .append_column("path", pa.array(paths))
            )
            file_ids = pa.array(
                range(download["file_id"], download["file_id"] + len(paths)), pa.int64()
            )
            yield metadata.set_column(
                _FILE_COLUMNS.index("file_id"), "file_id", file_ids
            )
