"""Bootstrap a warehouse and a landing zone from a legacy system's archive."""

from collections.abc import Iterable
from functools import partial

from flawmap.distributed.jobs import run_concurrently
from flawmap.plans.ranges import rebuild_ranges
from flawmap.sources.archive import (
    DOCUMENT_TABLES,
    read_documents,
    read_stored_cves,
    read_stored_entries,
    read_table,
)
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import CPE_DICTIONARY, CVES, SOURCES, VULNERABLE_CPES, Table
from flawmap.storage.warehouse import Warehouse

IMPORTED_TABLES = (CVES, VULNERABLE_CPES, CPE_DICTIONARY, SOURCES)


def import_stored_tables(
    warehouse: Warehouse, archive_dir: str, tables: tuple[Table, ...] = IMPORTED_TABLES
) -> None:
    """Import `tables`, a subset of `IMPORTED_TABLES`, from `archive_dir` into an empty warehouse."""
    spark = warehouse.spark
    with warehouse.transaction() as txn:
        if txn.before.layouts:
            raise ValueError(f"{warehouse.root.uri} already has tables")
        if CVES in tables:
            txn.replace(CVES, CVES.pad(read_stored_cves(spark, archive_dir)))
        if VULNERABLE_CPES in tables:
            rebuild_ranges(txn, read_stored_entries(spark, archive_dir))
        if CPE_DICTIONARY in tables:
            txn.replace(
                CPE_DICTIONARY, read_table(spark, archive_dir, "stored_dictionary")
            )
        if SOURCES in tables:
            ledger = read_table(spark, archive_dir, "stored_sources").selectExpr(
                "*", "etag AS imported_etag"
            )
            txn.replace(SOURCES, SOURCES.pad(ledger))


def restore_landing(
    landing: LandingZone,
    archive_dir: str,
    source_types: Iterable[str] = tuple(DOCUMENT_TABLES),
    with_log: bool = True,
) -> None:
    """Write archived documents of `source_types` to the landing zone as gzip files, optionally with the fetch log."""
    spark = landing.spark
    jobs = [
        partial(
            landing.deliver,
            read_documents(spark, archive_dir, source_type),
            source_type,
        )
        for source_type in source_types
    ]
    if with_log:
        jobs.append(
            partial(landing.log_attempts, read_table(spark, archive_dir, "fetch_log"))
        )
    run_concurrently(spark, *jobs)
