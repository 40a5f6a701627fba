"""Quarantine suspicious snapshots before they modify any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from flawmap.columns import FETCH_COLUMNS
from flawmap.distributed.broadcasts import prefilter_by_keys
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.functions.feeds import CPE_DICT, CVE_FEED, FeedNames
from flawmap.models.anomalies import SNAPSHOT_KEY, classify_snapshots, profile_snapshots
from flawmap.operators.screening import select_valid_revisions
from flawmap.plans.cves import exclude_retracted
from flawmap.storage.tables import (
    APPLIED_FILES,
    CPE_DICTIONARY,
    CVES,
    FETCH_OUTCOMES,
    QUARANTINE,
    SNAPSHOT_VERDICTS,
)
from flawmap.storage.warehouse import Snapshot, Transaction

_FEED_KEY = ["source_type", "url"]


def check_snapshot_admission(
    txn: Transaction,
    validated_by_source: dict[str, DataFrame],
    attempts: DataFrame | None,
    feed_names: FeedNames,
) -> tuple[DataFrame, DataFrame]:
    """Classify the batch's snapshots against earlier ones and append the verdicts to `snapshot_verdicts`.

    Returns the snapshots to hold, and a quarantine row for each file of the newly held snapshots.
    A resubmitted snapshot keeps its verdict. Held files are not marked as applied, so a run without this check
    releases them. A released snapshot joins the baseline for later snapshots; retracted ones are always excluded.

    A typical batch reads only the `cves` partitions that its own records map to.
    """
    before = txn.before
    history = txn.before.read(SNAPSHOT_VERDICTS)
    unclassified = materialize(
        profile_snapshots(
            validated_by_source, _read_referenced_cves(before, validated_by_source)
        ).join(history, SNAPSHOT_KEY, "left_anti")
    )
    held = history.where("verdict = 'hold'")
    released = held.join(
        before.read_around(APPLIED_FILES, held), SNAPSHOT_KEY, "left_semi"
    )
    # The fetch log is only needed to detect stale dictionaries.
    stored_outcomes = before.read(
        FETCH_OUTCOMES, None if CPE_DICT in validated_by_source else []
    )
    fetch_log = (
        stored_outcomes
        if attempts is None
        else union_by_name(stored_outcomes, attempts)
    )
    prior_verdicts = exclude_retracted(
        before, history.where(col("source_type").isin(*validated_by_source))
    )
    cves = before.read(
        CVES,
        (
            None
            if _has_initial_yearly_snapshot(unclassified, prior_verdicts, feed_names)
            else []
        ),
    )
    known_product_count = (
        before.read(CPE_DICTIONARY).count() if CPE_DICT in validated_by_source else 0
    )
    verdicts = materialize(
        classify_snapshots(
            unclassified,
            fetch_log,
            cves,
            feed_names,
            released,
            prior_verdicts,
            known_product_count,
        )
    )
    txn.append(SNAPSHOT_VERDICTS, verdicts)

    newly_held = verdicts.where("verdict = 'hold'").select(
        *SNAPSHOT_KEY, split("reasons", ",").alias("reasons")
    )
    files = (
        union_by_name(*validated_by_source.values())
        .select("source_type", "file_id", *FETCH_COLUMNS)
        .distinct()
    )
    quarantined = QUARANTINE.pad(lookup_join(files, newly_held, SNAPSHOT_KEY, "inner"))
    return (
        union_by_name(history, verdicts)
        .where("verdict = 'hold'")
        .select(*SNAPSHOT_KEY),
        quarantined,
    )


def _read_referenced_cves(
    tables: Snapshot, validated_by_source: dict[str, DataFrame]
) -> DataFrame:
    """Read the stored CVEs referenced by the batch's valid records. May return a superset for a large batch."""
    if CVE_FEED not in validated_by_source:
        return tables.read(CVES, [])
    cve_ids = select_valid_revisions(validated_by_source[CVE_FEED]).select("cve_id")
    return prefilter_by_keys(tables.read_around(CVES, cve_ids), cve_ids)


def _has_initial_yearly_snapshot(
    snapshots: DataFrame, prior_verdicts: DataFrame, feed_names: FeedNames
) -> bool:
    """Return whether any snapshot belongs to a yearly feed that has no earlier passing snapshot."""
    first_passes = (
        prior_verdicts.where("verdict = 'pass'")
        .groupBy(*_FEED_KEY)
        .agg(F.min("fetch_id").alias("first_pass"))
    )
    yearly_snapshots = snapshots.where(feed_names.year().isNotNull()).join(
        first_passes, _FEED_KEY, "left"
    )
    return not yearly_snapshots.where(
        "first_pass IS NULL OR first_pass > fetch_id"
    ).isEmpty()
