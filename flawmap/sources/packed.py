"""Read gzip files on the executors.

Spark's built-in codec either fails the job on a truncated or corrupt file or silently skips it. This reader
returns a null body instead, so the file can be reported.
"""

import gzip
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

# Exceptions raised when decompressing a file that is truncated, corrupt or in the wrong format.
CORRUPT_FILE_ERRORS = (EOFError, ValueError, gzip.BadGzipFile, zlib.error)

# Approximate size limit for the decompressed text in each output batch.
_MAX_BATCH_BYTES = 16 << 20


@lru_cache(maxsize=64)
def _get_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder_uri, safe=":/@"))


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a file URI to its file system and path."""
    folder_uri, _, filename = uri.rpartition("/")
    fs, folder = _get_filesystem(f"{folder_uri}/")
    return fs, f"{folder.rstrip('/')}/{filename}"


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by `path` with a fixed count. The rows are tiny relative to their files, so AQE would coalesce."""
    return files_df.repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def unpack_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `path` column with `body`, the decompressed text of the gzip file at that path."""
    for batch in batches:
        bodies, buffered_size = [], 0
        for rows_read, uri in enumerate(batch["path"].to_pylist(), start=1):
            bodies.append(_read_file(uri))
            buffered_size += len(bodies[-1] or "")
            if buffered_size >= _MAX_BATCH_BYTES or rows_read == batch.num_rows:
                metadata = batch.slice(
                    rows_read - len(bodies), len(bodies)
                ).drop_columns("path")
                yield metadata.append_column("body", pa.array(bodies, pa.string()))
                bodies, buffered_size = [], 0


def _read_file(uri: str) -> str | None:
    fs, path = resolve_uri(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        compressed = stream.read()
    try:
        return gzip.decompress(compressed).decode()
    except CORRUPT_FILE_ERRORS:
        return None
