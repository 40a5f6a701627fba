"""Distribute the package so that tasks can import it even if it is not installed on the executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from flawmap.distributed.checkpoints import new_scratch_path
from flawmap.filesystem import HadoopDirectory

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-modules.zip"

_distributed_contexts: WeakSet[SparkContext] = WeakSet()
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to all executors via the shared scratch directory, once per application.

    This is a no-op if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    with _distribution_lock:
        if spark.sparkContext in _distributed_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "modules"))
        scratch_dir.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(scratch_dir.path(_ARCHIVE_NAME))
        _distributed_contexts.add(spark.sparkContext)
