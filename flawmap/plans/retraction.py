"""Retract snapshots that were found to be corrupt after they were applied.

A regular merge cannot undo them: a correct record that arrives later is older than the corrupt one and is rejected.
Rejected records are not stored, so the affected CVEs are merged again from the source data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, isnotnull, isnull, lit, struct, when

from flawmap.columns import ATTEMPT_KEY_COLUMNS
from flawmap.distributed.broadcasts import broadcast_if_small, semi_join
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.functions.arrays import length, empty_if_null
from flawmap.functions.feeds import CPE_DICT, CVE_FEED
from flawmap.operators.revisions import merge_revisions, build_update_log
from flawmap.operators.screening import validate_feed_files, select_valid_revisions
from flawmap.plans.cves import replace_cves
from flawmap.plans.dictionary import restore_dictionary
from flawmap.plans.options import WITHOUT_RANGES, UpdateOptions
from flawmap.sources.landing import LandingZone, read_bodies
from flawmap.storage.tables import (
    APPLIED_FILES,
    CPE_UPDATES,
    CVE_RETRACTIONS,
    CVES,
    RETRACTED_SNAPSHOTS,
)
from flawmap.storage.warehouse import Transaction, Warehouse


def retract_snapshots(
    txn: Transaction,
    snapshots: DataFrame,
    imported_cves: DataFrame,
    revision_batches: Sequence[DataFrame],
    options: UpdateOptions = WITHOUT_RANGES,
) -> None:
    """Recompute `cves` and its ranges as if `snapshots`, identified by `fetch_id`, had never been ingested.

    `imported_cves` holds the warehouse's initial CVEs, and `revision_batches` the valid revisions received since, in
    merge order. A CVE whose row came from a retracted snapshot falls back to its next best revision, even a previously
    rejected one, or is deleted if there is none. It is reported in `cve_retractions`, and its old and new products are
    appended to `cpe_updates`. Retraction is permanent and idempotent: items of a retracted snapshot are rejected.
    """
    before = txn.before
    already_retracted = before.read(RETRACTED_SNAPSHOTS)
    to_retract, retract_count = materialize_and_count(
        snapshots.select("fetch_id").dropna().subtract(already_retracted)
    )
    if not retract_count:
        return
    txn.append(RETRACTED_SNAPSHOTS, to_retract)

    current_cves = before.read(CVES).withColumn("fetch_id", col("arrival.fetch_id"))
    affected_cves, affected_count = materialize_and_count(
        lookup_join(
            current_cves, broadcast_if_small(to_retract), ["fetch_id"], "left_semi"
        )
    )
    if not affected_count:
        return
    affected_ids = materialize(affected_cves.select("cve_id"))
    all_revisions = union_by_name(
        *(
            batch.withColumn("merge_no", lit(merge_no))
            for merge_no, batch in enumerate(revision_batches)
        )
    )
    affected_revisions = semi_join(all_revisions, affected_ids)
    remaining_revisions = lookup_join(
        affected_revisions,
        broadcast_if_small(union_by_name(already_retracted, to_retract)),
        ["fetch_id"],
        "left_anti",
    )
    base_cves = semi_join(CVES.pad(imported_cves), affected_ids)
    restored_cves = materialize(
        merge_revisions(
            base_cves,
            remaining_revisions,
            "published",
            "url",
            ties=["merge_no"],
            systems=options.systems,
        )
    )
    replace_cves(txn, affected_ids, affected_cves, restored_cves, options)

    old_and_new = affected_cves.join(
        restored_cves.select("cve_id", struct("*").alias("new")), "cve_id", "left"
    )
    products = array_union(empty_if_null("cpe_pairs"), empty_if_null("new.cpe_pairs"))
    txn.append(
        CPE_UPDATES,
        build_update_log(
            old_and_new.withColumn("cpe_pairs", products), options.escape_aware
        ),
    )
    report = old_and_new.select(
        "cve_id",
        col("fetch_id").alias("retracted_fetch_id"),
        when(isnull("new"), "removed").otherwise("restored").alias("outcome"),
        col("new.arrival.fetch_id").alias("restored_fetch_id"),
        "new.last_modified",
        when(isnotnull("new"), length("new.matches")).alias("match_count"),
        "new.cpe_pairs",
    )
    txn.append(CVE_RETRACTIONS, report)


def retract_landed(
    warehouse: Warehouse,
    landing: LandingZone,
    fetch_ids: Sequence[int],
    options: UpdateOptions = WITHOUT_RANGES,
) -> None:
    """Run `retract_snapshots` and `restore_dictionary` in one commit, for a warehouse loaded from a landing zone.

    If any CVE is affected, all applied feed files are read again. Imported data is read from the first commit.
    """
    with warehouse.transaction() as txn:
        before = txn.before
        initial_snapshot = warehouse.snapshot(min(txn.before.version, 1))
        applied_files = landing.files().join(
            before.read(APPLIED_FILES),
            ["source_type", "file_id", *ATTEMPT_KEY_COLUMNS],
            "left_semi",
        )
        feeds, dictionaries = (
            applied_files.where(col("source_type") == source_type)
            for source_type in (CVE_FEED, CPE_DICT)
        )
        snapshots = warehouse.spark.createDataFrame(
            [(fetch_id,) for fetch_id in fetch_ids], RETRACTED_SNAPSHOTS.ddl
        )
        revisions = select_valid_revisions(validate_feed_files(read_bodies(feeds)))
        retract_snapshots(
            txn,
            snapshots,
            initial_snapshot.read(CVES).where("arrival IS NULL"),
            [revisions],
            options,
        )
        restore_dictionary(
            txn,
            union_by_name(before.read(RETRACTED_SNAPSHOTS), snapshots),
            dictionaries,
            initial_snapshot,
        )
