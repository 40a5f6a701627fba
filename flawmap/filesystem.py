"""Basic file and directory operations on any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._new_path(path)).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified URI of a file or subdirectory."""
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._resolve(name))

    def names(self, name: str = ".") -> list[str]:
        """List the entries of a subdirectory in sorted order, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def read_parquet(self, names: Sequence[str], schema_ddl: str) -> DataFrame:
        """Read Parquet data from the given subdirectories. Return an empty DataFrame if `names` is empty."""
        if not names:
            return self._spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema_ddl}>>)) LIMIT 0"
            )
        return self._spark.read.schema(schema_ddl).parquet(*map(self.path, names))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or directory by renaming it to its final name in a single operation."""
        if self.exists(name) or not self._files.rename(
            self._resolve(staging_name), self._resolve(name)
        ):
            raise FileExistsError(self.path(name))

    def _resolve(self, name: str):
        return self._new_path(self.path(name))
