"""Shared query helpers: the archive's date range, and workspace setup for queries that write tables.

Every query that writes tables takes an `output` folder, from which `Warehouse` can read them afterwards.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from flawmap.distributed.checkpoints import new_scratch_path
from flawmap.functions.arrays import length
from flawmap.operators.items import filter_valid_items
from flawmap.operators.revisions import select_accepted_revisions
from flawmap.plans.migration import import_stored_tables, restore_landing
from flawmap.sources.archive import read_cve_items, read_table
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import Table
from flawmap.storage.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

# The period that the archive covers. Queries that depend on it take these as default arguments.
POLLING_START = datetime(2024, 12, 1, tzinfo=UTC)
AS_OF_YEAR = 2025


def read_archived_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid CVE items from the archive."""
    return filter_valid_items(read_cve_items(spark, folder))


def read_accepted_items(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Read the archived items that a merge into the stored CVEs would accept, including `extra_columns`."""
    return select_accepted_revisions(
        read_archived_revisions(spark, folder),
        read_table(spark, folder, "stored_cves"),
        *extra_columns,
    )


def create_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Create an empty warehouse in `output` (default: under the shared checkpoint folder) and log its location."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    if warehouse.snapshot().version:
        raise ValueError(f"{warehouse.root.uri} already has tables")
    _LOG.info("writing tables to %s", warehouse.root.uri)
    return warehouse


def create_seeded_warehouse(
    spark: SparkSession, folder: str, output: str | None, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with the archived state of the given tables."""
    warehouse = create_warehouse(spark, output)
    import_stored_tables(warehouse, folder, tables)
    return warehouse


def create_landing(spark: SparkSession) -> LandingZone:
    """Create an empty landing zone under the shared checkpoint folder."""
    return LandingZone(spark, new_scratch_path(spark, "landing"))


def create_seeded_landing(
    spark: SparkSession, folder: str, *source_types: str, with_log: bool = False
) -> LandingZone:
    """Create a landing zone and restore all archived documents of the given types into it as gzip files."""
    landing = create_landing(spark)
    restore_landing(landing, folder, source_types, with_log)
    return landing


def summarise_cves(cves: DataFrame, *arrival_fields: str) -> DataFrame:
    """Return the CVEs with a match count, comma-separated CPE pairs and the given fields of `arrival`."""
    return cves.select(
        "cve_id",
        "published",
        "last_modified",
        length("matches").alias("match_count"),
        array_join("cpe_pairs", ",").alias("cpe_pairs"),
        *(f"arrival.{name}" for name in arrival_fields),
    )
