"""Export the CVE table in the format that consumers read, which can also be imported into a new warehouse."""

import uuid

from pyspark.sql import SparkSession

from flawmap.filesystem import HadoopDirectory
from flawmap.functions.entries import entries_to_json
from flawmap.storage.tables import CVES
from flawmap.storage.warehouse import Warehouse


def export_cves(warehouse: Warehouse, target: str) -> str:
    """Write `cves` as `stored_cves.parquet` to the next numbered folder under `target` and return the folder's path.

    The folder is published with an atomic rename. Earlier exports are never modified, even if this one fails.
    """
    export_dir = HadoopDirectory(warehouse.spark, target)
    staging_path = f"_drafts/{uuid.uuid4().hex}"
    cves = warehouse.read(CVES).withColumn("matches_json", entries_to_json("matches"))
    cves = cves.select(
        "cve_id", "published", "last_modified", "matches_json", "cpe_pairs"
    )
    cves.write.parquet(export_dir.path(f"{staging_path}/stored_cves.parquet"))
    folder_name = _export_folder_name(_latest_export_number(export_dir) + 1)
    export_dir.publish(staging_path, folder_name)
    return export_dir.path(folder_name)


def find_latest_export(spark: SparkSession, target: str) -> str | None:
    """Return the path of the latest export under `target`, or None if there is none."""
    export_dir = HadoopDirectory(spark, target)
    number = _latest_export_number(export_dir)
    return export_dir.path(_export_folder_name(number)) if number else None


def _latest_export_number(export_dir: HadoopDirectory) -> int:
    return max(
        (int(name) for name in export_dir.names() if name.isdecimal()), default=0
    )


def _export_folder_name(number: int) -> str:
    return f"{number:06}"
