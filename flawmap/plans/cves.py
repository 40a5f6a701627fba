"""Keep `cves`, its two change logs and `vulnerable_cpes` in sync."""

from pyspark.sql import DataFrame

from flawmap.columns import REVISION_KEY_COLUMNS
from flawmap.distributed.broadcasts import broadcast_if_small, prefilter_by_keys
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.functions.arrays import length
from flawmap.operators.items import get_latest_items, with_entries
from flawmap.operators.ranges import explode_entries
from flawmap.operators.revisions import (
    select_accepted_revisions,
    merge_revisions,
    build_update_log,
)
from flawmap.operators.screening import (
    faults,
    validate_cve_items,
    select_valid_revisions,
)
from flawmap.plans.options import DEFAULT_OPTIONS, UpdateOptions
from flawmap.plans.ranges import rebuild_ranges, refresh_ranges
from flawmap.storage.tables import (
    CPE_UPDATES,
    CVE_CHANGES,
    CVES,
    QUARANTINE,
    RANGE_CHANGES,
    RANGE_COUNTS,
    RETRACTED_SNAPSHOTS,
    VULNERABLE_CPES,
)
from flawmap.storage.warehouse import Snapshot, Transaction


def exclude_retracted(tables: Snapshot, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to a retracted snapshot."""
    if not tables.has(RETRACTED_SNAPSHOTS):
        return df
    return lookup_join(
        df,
        broadcast_if_small(tables.read(RETRACTED_SNAPSHOTS)),
        ["fetch_id"],
        "left_anti",
    )


def read_stored_cves(tables: Snapshot, revisions: DataFrame) -> DataFrame:
    """Read the revision key, `arrival` and `matches` of the stored CVEs referenced by `revisions`.

    May return a superset for a large batch. If the prefilter was applied and the range refresh also needs the rows,
    they are materialized so that the partitions are scanned only once.
    """
    cve_ids = materialize(revisions.select("cve_id"))
    partition_rows = tables.read_around(CVES, cve_ids).select(
        *REVISION_KEY_COLUMNS, "arrival", "matches"
    )
    prefiltered = prefilter_by_keys(partition_rows, cve_ids)
    return (
        materialize(prefiltered)
        if prefiltered is not partition_rows and tables.has(RANGE_COUNTS)
        else prefiltered
    )


def apply_revisions(
    txn: Transaction, revisions: DataFrame, options: UpdateOptions
) -> DataFrame:
    """Merge valid revisions, log the accepted ones and refresh the ranges. Returns the accepted revisions.

    No table is modified if no revision is accepted.
    """
    revisions = exclude_retracted(txn.before, revisions)
    stored_cves = read_stored_cves(txn.before, revisions)
    # Strict mode commits one cycle at a time, so it orders by cycle before arrival.
    order = ["cycle_no", "arrival"] if options.strict else ["arrival", "cycle_no"]
    accepted = select_accepted_revisions(
        revisions, stored_cves, "published", "or_matches", "url", order=order
    )
    return upsert_accepted_revisions(txn, stored_cves, accepted, options)


def upsert_accepted_revisions(
    txn: Transaction,
    stored_cves: DataFrame,
    revisions: DataFrame,
    options: UpdateOptions,
) -> DataFrame:
    """Extract the entries of accepted revisions, log the revisions, and upsert the latest one for each CVE."""
    accepted, accepted_count = materialize_and_count(
        with_entries(revisions, options.systems)
    )
    if accepted_count:
        count_columns = {
            "match_count": length("matches"),
            "pair_count": length("cpe_pairs"),
        }
        txn.append(CVE_CHANGES, accepted.withColumns(count_columns))
        txn.append(CPE_UPDATES, build_update_log(accepted, options.escape_aware))
        latest = materialize(
            get_latest_items(accepted, "published", "matches", "cpe_pairs", "url")
        )
        replace_cves(txn, latest.select("cve_id"), stored_cves, latest, options)
    return accepted


def replace_cves(
    txn: Transaction,
    cve_ids: DataFrame,
    stored_cves: DataFrame,
    new_cves: DataFrame,
    options: UpdateOptions,
) -> None:
    """Replace the rows for `cve_ids` with `new_cves` and update the ranges.

    CVEs without a new row are deleted. `stored_cves` must include the current rows for `cve_ids`.
    """
    before, affected_partitions, cve_ids = (
        txn.before,
        txn.before.partitions_of(CVES, cve_ids),
        broadcast_if_small(cve_ids),
    )

    def merge_partitions(partitions: list[str] | None) -> DataFrame:
        return union_by_name(
            before.read(CVES, partitions).join(cve_ids, "cve_id", "left_anti"),
            new_cves.select(*CVES.columns),
        )

    txn.replace(CVES, merge_partitions(affected_partitions), affected_partitions)
    if before.has(RANGE_COUNTS):
        range_changes = refresh_ranges(
            txn, stored_cves.join(cve_ids, "cve_id", "left_semi"), new_cves
        )
    elif before.has(VULNERABLE_CPES) or options.create_ranges:
        range_changes = rebuild_ranges(txn, explode_entries(merge_partitions(None)))
    else:
        return
    if options.publish_range_changes:
        txn.replace(RANGE_CHANGES, range_changes)


def quarantine_invalid_items(txn: Transaction, items: DataFrame) -> DataFrame:
    """Validate parsed items, quarantine the invalid ones and return the rest."""
    validated = materialize(validate_cve_items(items))
    txn.append(QUARANTINE, faults(validated))
    return select_valid_revisions(validated)


def apply_items(
    txn: Transaction, items: DataFrame, options: UpdateOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate parsed items, quarantine the invalid ones and apply the rest. Returns the accepted revisions."""
    return apply_revisions(txn, quarantine_invalid_items(txn, items), options)


def load_backlog(txn: Transaction, cves: DataFrame, items: DataFrame) -> None:
    """Create the CVE table from `cves` and a backlog of parsed items, quarantining the invalid ones.

    This takes a single shuffle because it needs only the latest revision of each CVE and writes no change logs.
    """
    if txn.before.has(CVES):
        raise ValueError(
            "the warehouse already has CVEs; use apply_items, which also updates logs and ranges"
        )
    txn.replace(
        CVES,
        merge_revisions(
            CVES.pad(cves), quarantine_invalid_items(txn, items), "published", "url"
        ),
    )
