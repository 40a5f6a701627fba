"""Maintain `vulnerable_cpes` incrementally, at a cost proportional to the change rather than the table size.

`range_counts` holds a reference count per range: the number of CVE entries that declare it. A batch applies its deltas
to those counts, and only a range whose count changes to or from zero can affect the range table. Most of these only
need to be compared with their product key's covering end. A key's other ranges are read only if that end changes.

A backlog that affects every partition of the counts has to read them all anyway, so it prunes them in a single step.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from flawmap.columns import ENTRY_COLUMNS, PRODUCT_COLUMNS, PRODUCT_KEY_COLUMNS
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.operators import ranges
from flawmap.storage.tables import CVES, RANGE_COUNTS, VULNERABLE_CPES
from flawmap.storage.warehouse import Snapshot, Transaction


def rebuild_ranges(txn: Transaction, entries: DataFrame) -> DataFrame:
    """Rebuild `vulnerable_cpes` from the entries of all CVEs and return the added and removed ranges.

    If the warehouse also stores the CVEs, this writes the counts that `refresh_ranges` needs as well.
    """
    return _prune_all(txn, ranges.count_entries(entries))


def _prune_all(txn: Transaction, counts: DataFrame) -> DataFrame:
    keyed_counts = materialize(ranges.with_end_key(counts))
    pruned = (
        ranges.mark_covered(keyed_counts, keyed_counts)
        .where("NOT covered")
        .select(*ENTRY_COLUMNS)
    )
    txn.replace(VULNERABLE_CPES, pruned)
    if txn.will_have(CVES):
        txn.replace(RANGE_COUNTS, keyed_counts)
    return ranges.diff_ranges(txn.before.read(VULNERABLE_CPES), pruned)


def refresh_ranges(
    txn: Transaction, old_cves: DataFrame, new_cves: DataFrame
) -> DataFrame:
    """Incrementally update the ranges after `new_cves` replace `old_cves`. Returns the added and removed ranges."""
    before = txn.before
    signed_matches = union_by_name(
        old_cves.select("matches", lit(-1).alias("step")),
        new_cves.select("matches", lit(1).alias("step")),
    )
    deltas, delta_count = materialize_and_count(
        ranges.compute_entry_deltas(signed_matches)
    )
    if not delta_count:
        return deltas.selectExpr(*ENTRY_COLUMNS, "CAST(NULL AS string) AS change_kind")

    affected_partitions = before.partitions_of(RANGE_COUNTS, deltas)
    updated_counts = ranges.apply_entry_deltas(
        before.read(RANGE_COUNTS, affected_partitions), deltas
    )
    if len(affected_partitions) == len(before.partitions(RANGE_COUNTS)):
        return _prune_all(
            txn, updated_counts.where("entry_count > 0").drop("change_kind")
        )

    updated_counts = materialize(updated_counts)
    txn.replace(
        RANGE_COUNTS, updated_counts.where("entry_count > 0"), affected_partitions
    )

    changes, change_count = materialize_and_count(
        _compute_pruned_changes(before, updated_counts.where("change_kind IS NOT NULL"))
    )
    if change_count:
        affected_partitions = before.partitions_of(VULNERABLE_CPES, changes)
        updated_ranges = ranges.apply_range_changes(
            before.read(VULNERABLE_CPES, affected_partitions), changes
        )
        txn.replace(VULNERABLE_CPES, updated_ranges, affected_partitions)
    return changes


def read_range_counts(tables: Snapshot, products: DataFrame) -> DataFrame:
    """Read the `range_counts` partitions containing `products`, or count all CVE entries if the table is missing."""
    if tables.has(RANGE_COUNTS):
        return tables.read_around(RANGE_COUNTS, products)
    return ranges.count_entries(ranges.explode_entries(tables.read(CVES)))


def _compute_pruned_changes(before: Snapshot, raw_changes: DataFrame) -> DataFrame:
    """Compute the range table's changes from the ranges whose count left zero (`added`) or reached it (`removed`)."""
    # In the range table, the rows with no start version are the ones that end at the covering end.
    null_start_keys = raw_changes.selectExpr(
        *PRODUCT_COLUMNS, "CAST(NULL AS string) AS start_version"
    )
    marked_changes = materialize(
        ranges.mark_covered(
            ranges.with_end_key(raw_changes),
            before.read_around(VULNERABLE_CPES, null_start_keys),
        )
    )
    uncovered_changes = marked_changes.where("NOT covered")
    max_end_change_kind = max_by(
        "change_kind", struct("end_key", col("change_kind") == "added")
    )
    end_changes_by_key = uncovered_changes.where("start_version IS NULL").groupBy(
        *PRODUCT_KEY_COLUMNS
    )
    changed_end_keys, changed_end_count = materialize_and_count(
        end_changes_by_key.agg((max_end_change_kind == "removed").alias("may_fall"))
    )
    if not changed_end_count:
        return uncovered_changes.select(*ENTRY_COLUMNS, "change_kind")

    def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(df, keys, PRODUCT_KEY_COLUMNS, "left_semi")

    removed_end_keys = changed_end_keys.where("may_fall")
    stored_ranges = filter_by_keys(
        before.read_around(VULNERABLE_CPES, changed_end_keys), changed_end_keys
    )
    candidate_ranges = filter_by_keys(
        before.read_around(RANGE_COUNTS, removed_end_keys), removed_end_keys
    )
    direct_changes = lookup_join(
        uncovered_changes, changed_end_keys, PRODUCT_KEY_COLUMNS, "left_anti"
    ).select(*ENTRY_COLUMNS, "change_kind")
    return union_by_name(
        direct_changes,
        ranges.prune_incrementally(
            stored_ranges,
            candidate_ranges,
            filter_by_keys(marked_changes, changed_end_keys),
        ),
    )
