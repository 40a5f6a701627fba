"""Tracking the periods in which packages are vulnerable as the CVE table changes.

Changes are modelled as *deltas*: a value (`step`) added to a running count at a timestamp (`moment`, in microseconds).
Deltas with the same timestamp are summed first, so replacing one range or CVE with another causes no state change.
A *transition* is a delta of 1 when something becomes vulnerable, or -1 when it is cleared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from flawmap.columns import PRODUCT_COLUMNS, REVISION_KEY_COLUMNS
from flawmap.distributed.broadcasts import broadcast_if_small
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.intervals import into_blocks
from flawmap.distributed.rows import first_per_key, lookup_join, union_by_name
from flawmap.distributed.scans import min_before, scan, sum_before
from flawmap.operators.ranges import compute_entry_deltas, with_span

# Sentinel timestamp for the deltas that describe the initial state. It sorts before all others.
OUTSET = -(2**63)

_PACKAGE = ["package_id", "repo", *PRODUCT_COLUMNS]

# Up to this many releases per product, a direct range join is cheaper than sorting ranges and releases into blocks.
_MAX_PAIRED_RELEASES = 100


def get_effective_revisions(
    revisions: DataFrame, cves: DataFrame, *columns: str
) -> DataFrame:
    """Return the revisions that become their CVE's current row at their `moment`, with the given `columns`.

    The effective revision at any time is the latest one fetched so far, with ties broken by earliest arrival.
    `previous_last_modified` and `previous_moment` identify the state that each revision supersedes.
    """

    def build_state(effective_at: Column) -> Column:
        return struct(
            (-unix_micros("last_modified")).alias("age"),
            "arrival",
            effective_at.alias("moment"),
        )

    revision_states = revisions.select(
        *REVISION_KEY_COLUMNS,
        "moment",
        "arrival",
        *columns,
        build_state(col("moment")).alias("_state")
    )
    stored_states = cves.select("cve_id", build_state(lit(OUTSET)).alias("_stored"))
    candidates = lookup_join(
        first_per_key(revision_states, ["cve_id", "moment"], "_state"),
        stored_states,
        ["cve_id"],
    )
    newer_revisions = candidates.where("_stored IS NULL OR _state < _stored")
    previous_state = coalesce("_best", "_stored")
    return (
        scan(newer_revisions, ["cve_id"], ["moment"], _best=min_before("_state"))
        .where("_best IS NULL OR _state < _best")
        .withColumn("previous_last_modified", timestamp_micros(-previous_state["age"]))
        .withColumn("previous_moment", previous_state["moment"])
        .drop("_state", "_stored", "_best")
    )


def compute_timed_entry_deltas(
    effective_revisions: DataFrame, cves: DataFrame
) -> DataFrame:
    """Compute the timestamped entry deltas from applying revisions to the `cves` table.

    `effective_revisions` is the output of `get_effective_revisions` and must include `matches`.
    """
    new_states = effective_revisions.select("cve_id", "moment", "matches")
    all_states = union_by_name(
        new_states, cves.select("cve_id", lit(OUTSET).alias("moment"), "matches")
    )
    predecessor_links = effective_revisions.select(
        "cve_id", "moment", "previous_moment"
    )
    superseded_states = lookup_join(
        predecessor_links,
        all_states.withColumnRenamed("moment", "previous_moment"),
        ["cve_id", "previous_moment"],
    )
    return compute_entry_deltas(
        union_by_name(
            new_states.withColumn("step", lit(1)),
            superseded_states.withColumn("step", lit(-1)),
        ),
        "moment",
    )


def compute_release_transitions(
    releases: DataFrame, range_deltas: DataFrame
) -> DataFrame:
    """Compute the transitions that `range_deltas` cause for distinct releases, keyed by product and `position`.

    Most products have few releases and use a direct range join. Skewed products with many releases are joined
    through blocks instead, which avoids pairing every release with every range.
    """
    releases, release_key = materialize(releases), [*PRODUCT_COLUMNS, "position"]
    release_counts = releases.groupBy(*PRODUCT_COLUMNS).count()
    skewed_products, skewed_count = materialize_and_count(
        release_counts.where(col("count") > _MAX_PAIRED_RELEASES).select(
            *PRODUCT_COLUMNS
        )
    )
    if not skewed_count:
        return _find_transitions(
            _deltas_by_range_join(releases, range_deltas), release_key
        )

    skewed_products = broadcast_if_small(skewed_products)
    unskewed_inputs = [
        lookup_join(df, skewed_products, PRODUCT_COLUMNS, "left_anti")
        for df in (releases, range_deltas)
    ]
    skewed_inputs = [
        lookup_join(df, skewed_products, PRODUCT_COLUMNS, "left_semi")
        for df in (releases, range_deltas)
    ]
    return _find_transitions(
        union_by_name(
            _deltas_by_range_join(*unskewed_inputs), _deltas_by_blocks(*skewed_inputs)
        ),
        release_key,
    )


def _deltas_by_range_join(releases: DataFrame, range_deltas: DataFrame) -> DataFrame:
    """Join each release to the deltas of the ranges that contain it."""
    return lookup_join(
        with_span(range_deltas), releases, PRODUCT_COLUMNS, "inner"
    ).where("opens <= position AND position < closes")


def _deltas_by_blocks(releases: DataFrame, range_deltas: DataFrame) -> DataFrame:
    """Join each release to the transitions of its blocks.

    Ranges are counted per block of adjacent releases. Each release belongs to only a few blocks, and gets a row
    only when the range count of one of them changes from or to zero.
    """
    span_deltas = _sum_deltas(
        with_span(range_deltas), [*PRODUCT_COLUMNS, "opens", "closes"]
    )
    release_blocks, span_blocks = into_blocks(releases, span_deltas, PRODUCT_COLUMNS)
    block_transitions = _find_transitions(span_blocks, [*PRODUCT_COLUMNS, "block"])
    return lookup_join(
        release_blocks, block_transitions, [*PRODUCT_COLUMNS, "block"], "inner"
    )


def apply_transitions(alerts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Merge transitions into the existing alerts of the affected packages and return their full alert history.

    Transitions before a package's `watched_from` are clamped to that time. Opposite transitions with the same
    timestamp cancel out, so the result does not depend on batch boundaries.
    """
    alert_endpoints = expr(
        "inline(array(struct(raised_at AS at, 1 AS step), struct(cleared_at AS at, -1 AS step)))"
    )
    existing_transitions = (
        alerts.select(*_PACKAGE, alert_endpoints)
        .where("at IS NOT NULL")
        .withColumn("moment", unix_micros("at"))
    )
    new_transitions = transitions.withColumn(
        "moment", greatest("moment", unix_micros("watched_from"))
    )
    aggregates = F.sum("step").alias("step"), F.max("watched_from").alias(
        "watched_from"
    )
    # Each window partition holds at most one row per transition timestamp of its package.
    package_window = Window.partitionBy("package_id")
    return (
        union_by_name(existing_transitions, new_transitions)
        .groupBy(*_PACKAGE, timestamp_micros("moment").alias("raised_at"))
        .agg(*aggregates)
        .withColumn(
            "on_listing", col("raised_at") == F.max("watched_from").over(package_window)
        )
        .where("step != 0")
        .withColumn(
            "cleared_at", lead("raised_at").over(package_window.orderBy("raised_at"))
        )
        .where("step > 0")
        .selectExpr(
            *_PACKAGE,
            "raised_at",
            "cleared_at",
            "if(on_listing, 'listed', 'cve_change') AS cause"
        )
    )


def _sum_deltas(deltas: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return (
        deltas.groupBy(*group_keys, "moment")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )


def _find_transitions(deltas: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the timestamps at which each group's running count changes from or to zero."""
    running_counts = scan(
        _sum_deltas(deltas, group_keys),
        group_keys,
        ["moment"],
        depth=sum_before("step"),
    )
    return running_counts.where("depth = 0 OR depth + step = 0").selectExpr(
        *group_keys, "moment", "if(step > 0, 1, -1) AS step"
    )
