"""Streaming jobs that replay the archive in several batches, restarting before each batch."""

from pyspark.sql import DataFrame, SparkSession

from flawmap.columns import PRODUCT_COLUMNS, REVISION_KEY_COLUMNS
from flawmap.functions.feeds import CPE_DICT, CVE_FEED
from flawmap.plans.options import WITHOUT_RANGES
from flawmap.queries.workspace import (
    summarise_cves,
    create_landing,
    create_warehouse,
    create_seeded_warehouse,
)
from flawmap.sources.archive import read_cve_items, read_documents, read_table
from flawmap.storage import tables
from flawmap.storage.warehouse import Warehouse
from flawmap.streaming.monitors import (
    start_package_alerts,
    start_package_exposure,
    start_source_health,
)
from flawmap.streaming.replay import replay_by_event_time, replay_rows, split_deliveries
from flawmap.streaming.revisions import (
    start_item_ingest,
    start_product_activity,
    start_revision_archive,
)
from flawmap.streaming.updater import run_updater


def _replay_files(warehouse: Warehouse, folder: str, source_type: str) -> None:
    landing = create_landing(warehouse.spark)
    for batch in split_deliveries(
        read_documents(warehouse.spark, folder, source_type), "fetch_id"
    ):
        landing.deliver(batch, source_type)
        run_updater(warehouse, landing, options=WITHOUT_RANGES, follow_log=False)


def stream_cve_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply incoming feed files to the CVE table, product log and feed totals, and return the CVEs."""
    warehouse = create_seeded_warehouse(
        spark, folder, output, tables.CVES, tables.SOURCES
    )
    _replay_files(warehouse, folder, CVE_FEED)
    return summarise_cves(warehouse.read(tables.CVES), "file_id", "item_pos")


def stream_cpe_dict_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the CPE dictionary with each newer complete snapshot and return the final dictionary."""
    warehouse = create_seeded_warehouse(spark, folder, output, tables.CPE_DICTIONARY)
    _replay_files(warehouse, folder, CPE_DICT)
    return warehouse.read(tables.CPE_DICTIONARY)


def stream_cpe_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream CVE items, log the products of each accepted item exactly once, and return the log."""
    warehouse = create_seeded_warehouse(spark, folder, output, tables.CVES)
    items = read_cve_items(spark, folder)
    replay_rows(
        items,
        lambda stream: start_item_ingest(stream, warehouse, options=WITHOUT_RANGES),
        order="fetch_id",
    )
    return warehouse.read(tables.CPE_UPDATES).select(
        "arrival.item_id", "cpe_pair", "cve_id", *PRODUCT_COLUMNS
    )


def stream_range_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the vulnerable version ranges from streamed CVE items and return the final table."""
    warehouse = create_seeded_warehouse(
        spark, folder, output, tables.CVES, tables.VULNERABLE_CPES
    )
    replay_rows(
        read_cve_items(spark, folder),
        lambda stream: start_item_ingest(stream, warehouse),
        order="fetch_id",
    )
    return warehouse.read(tables.VULNERABLE_CPES)


def stream_revision_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive one full item per revision, deduplicating redeliveries, and return the revision keys."""
    warehouse = create_warehouse(spark, output)
    replay_rows(
        read_cve_items(spark, folder),
        lambda stream: start_revision_archive(stream, warehouse),
    )
    return warehouse.read(tables.REVISION_ARCHIVE).select(*REVISION_KEY_COLUMNS)


def stream_product_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain and return daily revision counts per product, updating past days for late-arriving items."""
    warehouse = create_warehouse(spark, output)
    replay_rows(
        read_cve_items(spark, folder),
        lambda stream: start_product_activity(stream, warehouse),
    )
    return warehouse.read(tables.PRODUCT_ACTIVITY)


def stream_source_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each feed's ETag, last check, last success and failures, and return the final state per feed."""
    warehouse = create_warehouse(spark, output)
    fetch_log = read_table(spark, folder, "fetch_log")
    stored_sources = read_table(spark, folder, "stored_sources")
    replay_rows(
        fetch_log, lambda stream: start_source_health(stream, warehouse, stored_sources)
    )
    return warehouse.read(tables.SOURCE_HEALTH).drop(
        "etag_fetch_id", "last_fetch_id", "success_fetch_id"
    )


def stream_package_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream package listings, raise one alert per vulnerable package, and return all alerts."""
    warehouse = create_seeded_warehouse(spark, folder, output, tables.VULNERABLE_CPES)
    listings = read_table(spark, folder, "package_versions")
    replay_rows(listings, lambda stream: start_package_alerts(stream, warehouse))
    return warehouse.read(tables.PACKAGE_ALERTS)


def stream_package_exposure(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Raise and clear alerts from the CVE revision and package listing streams, and return all exposure periods."""
    warehouse = create_seeded_warehouse(
        spark, folder, output, tables.CVES, tables.VULNERABLE_CPES
    )
    inputs = (read_cve_items(spark, folder), "fetched_at"), (
        read_table(spark, folder, "package_versions"),
        "listed_at",
    )
    replay_by_event_time(
        inputs,
        lambda items, listings: start_package_exposure(items, listings, warehouse),
    )
    return warehouse.read(tables.PACKAGE_EXPOSURE).select(
        "package_id", "raised_at", "repo", "cleared_at", "cause"
    )
