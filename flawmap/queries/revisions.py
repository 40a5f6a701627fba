"""Queries on merging unpacked items into the stored CVEs, and on the resulting revision history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from flawmap.functions.entries import entries_to_json
from flawmap.operators import history
from flawmap.operators.items import filter_valid_items
from flawmap.operators.revisions import find_mass_withdrawals, merge_revisions
from flawmap.plans.cves import apply_items, load_backlog
from flawmap.plans.retraction import retract_snapshots
from flawmap.queries.workspace import (
    POLLING_START,
    read_accepted_items,
    read_archived_revisions,
    summarise_cves,
    create_warehouse,
    create_seeded_warehouse,
)
from flawmap.sources.archive import (
    read_cve_items,
    read_for_parsing,
    read_stored_cves,
    read_table,
)
from flawmap.storage.tables import CVE_HISTORY, CVE_RETRACTIONS, CVES, VULNERABLE_CPES


def cve_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the item backlog into the stored CVEs and return each CVE with its source item, if any."""
    warehouse = create_warehouse(spark, output)
    with warehouse.transaction() as txn:
        load_backlog(
            txn, read_stored_cves(spark, folder), read_cve_items(spark, folder)
        )
    return summarise_cves(warehouse.read(CVES), "item_id")


def snapshot_retraction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply pending snapshots without admission checks, retract the mass withdrawals and return the repaired CVEs."""
    warehouse = create_seeded_warehouse(spark, folder, output, CVES, VULNERABLE_CPES)
    backlog, pending = (
        read_for_parsing(spark, folder, name)
        for name in ("cve_items", "pending_cve_items")
    )
    with warehouse.transaction() as txn:
        apply_items(txn, backlog)
    with warehouse.transaction() as txn:
        corrupt_snapshots = find_mass_withdrawals(apply_items(txn, pending))
    with warehouse.transaction() as txn:
        imported_cves = warehouse.snapshot(1).read(CVES)
        retract_snapshots(
            txn,
            corrupt_snapshots,
            imported_cves,
            [filter_valid_items(backlog), filter_valid_items(pending)],
        )
    return warehouse.read(CVE_RETRACTIONS).withColumn(
        "cpe_pairs", array_join("cpe_pairs", ",")
    )


def cve_matches_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each merged CVE's entries to the canonical twelve-element JSON format that consumers read."""
    merged_cves = merge_revisions(
        read_stored_cves(spark, folder), read_archived_revisions(spark, folder)
    )
    return merged_cves.select(
        "cve_id", entries_to_json("matches").alias("matches_json")
    )


def cve_accepted_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that a sequential merge accepts, with the timestamp of the revision that each replaces."""
    accepted = read_accepted_items(spark, folder)
    return accepted.select(
        "arrival.item_id",
        "arrival.fetch_id",
        "cve_id",
        "last_modified",
        "previous_last_modified",
    )


def cve_revision_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the history table and return every revision of each CVE with its validity interval."""
    warehouse = create_warehouse(spark, output)
    with warehouse.transaction() as txn:
        cve_history = history.build_revision_history(
            read_accepted_items(spark, folder, "or_matches"),
            read_stored_cves(spark, folder),
        )
        txn.replace(CVE_HISTORY, cve_history)
    return warehouse.read(CVE_HISTORY).drop("matches")


def cve_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that each accepted item adds or removes, or whose ranges it changes."""
    return history.compute_product_changes(
        read_accepted_items(spark, folder, "or_matches"),
        read_stored_cves(spark, folder),
    )


def conflicting_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find revisions that have the same modification time but different entries."""
    return history.find_conflicting_revisions(
        read_archived_revisions(spark, folder), read_stored_cves(spark, folder)
    )


def time_to_first_match(
    spark: SparkSession, folder: str, since: datetime = POLLING_START
) -> DataFrame:
    """Compute, per assigner, how long newly published CVEs remain without a usable match."""
    return history.compute_time_to_first_match(
        read_archived_revisions(spark, folder), since
    )


def unmatched_cve_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of known CVEs, CVEs without a usable match and changed CVEs."""
    accepted = read_accepted_items(spark, folder, "or_matches", "fetched_at")
    return history.compute_unmatched_backlog(
        accepted,
        read_stored_cves(spark, folder),
        read_table(spark, folder, "cve_items"),
    )
