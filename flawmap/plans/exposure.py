"""Keep `package_exposure` in sync with both CVEs and package listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.broadcasts import prefilter_by_keys
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.operators.alerts import (
    OUTSET,
    apply_transitions,
    compute_release_transitions,
    get_effective_revisions,
    compute_timed_entry_deltas,
)
from flawmap.operators.packages import select_checkable_packages
from flawmap.plans.cves import (
    read_stored_cves,
    quarantine_invalid_items,
    upsert_accepted_revisions,
    exclude_retracted,
)
from flawmap.plans.options import DEFAULT_OPTIONS, UpdateOptions
from flawmap.plans.ranges import read_range_counts
from flawmap.storage.tables import PACKAGE_EXPOSURE, WATCHED_PACKAGES
from flawmap.storage.warehouse import Transaction

# Key of the watermark: the event time of the latest change to the CVE table.
_CLOCK_KEY = "package_exposure.clock"


def apply_exposure(
    txn: Transaction,
    items: DataFrame,
    listings: DataFrame,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> None:
    """Merge parsed `items`, start watching `listings`, and open and close alerts for all watched packages.

    Each item takes effect at its `fetched_at` and each listing at its `listed_at`, regardless of the batch's time
    span. Late rows are not dropped; they take effect at the watermark, the time of the latest applied CVE change.
    Only the packages and ranges of the affected products are read. Changes that other jobs make to `cves` raise no
    alerts, so this job needs a dedicated warehouse.
    """
    before = txn.before
    watermark = txn.marks.get(_CLOCK_KEY, OUTSET)
    valid_items = exclude_retracted(before, quarantine_invalid_items(txn, items))
    revisions = valid_items.withColumn(
        "moment", greatest(unix_micros("fetched_at"), lit(watermark))
    )
    stored_cves = read_stored_cves(before, revisions)
    effective_revisions = get_effective_revisions(
        revisions, stored_cves, "published", "or_matches", "url", "cycle_no"
    )
    accepted = upsert_accepted_revisions(txn, stored_cves, effective_revisions, options)
    txn.marks[_CLOCK_KEY] = accepted.agg(
        coalesce(F.max("moment"), lit(watermark))
    ).first()[0]
    deltas = materialize(compute_timed_entry_deltas(accepted, stored_cves))

    watched_from = timestamp_micros(greatest(unix_micros("listed_at"), lit(watermark)))
    listed_packages = materialize(
        select_checkable_packages(
            listings.withColumn("watched_from", watched_from),
            "package_id",
            "repo",
            "watched_from",
        )
    )
    new_packages = materialize(
        listed_packages.join(
            before.read_around(WATCHED_PACKAGES, listed_packages),
            "package_id",
            "left_anti",
        )
    )
    txn.append(WATCHED_PACKAGES, new_packages)

    changed_products = deltas.select(*PRODUCT_COLUMNS).distinct()
    existing_packages = lookup_join(
        before.read_around(WATCHED_PACKAGES, changed_products),
        changed_products,
        PRODUCT_COLUMNS,
        "left_semi",
    )
    packages, package_count = materialize_and_count(
        union_by_name(existing_packages, new_packages.withColumn("is_new", lit(True)))
    )
    if package_count:
        _update_alerts(txn, packages, deltas)


def _update_alerts(txn: Transaction, packages: DataFrame, deltas: DataFrame) -> None:
    before = txn.before
    products = materialize(packages.select(*PRODUCT_COLUMNS).distinct())
    release_key = [*PRODUCT_COLUMNS, "position"]
    # Prefilter to avoid skew: shuffling by product would make one task parse the versions of all of a kernel's ranges.
    stored_counts = prefilter_by_keys(read_range_counts(before, products), products)
    initial_deltas = stored_counts.withColumnRenamed("entry_count", "step").withColumn(
        "moment", lit(OUTSET)
    )
    release_transitions = compute_release_transitions(
        packages.select(*release_key).distinct(), union_by_name(initial_deltas, deltas)
    )
    # The initial state of an already watched package is already recorded in its alerts.
    transitions = materialize(
        lookup_join(packages, release_transitions, release_key, "inner").where(
            col("is_new") | (col("moment") > OUTSET)
        )
    )

    affected_partitions = before.partitions_of(PACKAGE_EXPOSURE, transitions)
    alerts = before.read(PACKAGE_EXPOSURE, affected_partitions)
    package_ids = transitions.select("package_id")
    updated_alerts = apply_transitions(
        alerts.join(package_ids, "package_id", "left_semi"), transitions
    )
    txn.replace(
        PACKAGE_EXPOSURE,
        union_by_name(
            alerts.join(package_ids, "package_id", "left_anti"), updated_alerts
        ),
        affected_partitions,
    )
