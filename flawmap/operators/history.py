"""Revision history and change reports for CVEs.

A CVE's *states* are its row in `cves`, if any, and its accepted revisions. The revisions come from
`select_accepted_revisions` and must include `or_matches` and `fetched_at`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from flawmap.columns import ENTRY_COLUMNS, PRODUCT_COLUMNS, REVISION_KEY_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.intervals import count_covering_intervals
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.distributed.scans import count_before, min_before, scan, sum_before
from flawmap.functions.arrays import length, empty_if_null, sorted_distinct
from flawmap.functions.entries import extract_products
from flawmap.functions.times import seconds_between, utc_day_number
from flawmap.operators.items import with_entries, with_products

_EARLIEST_MICROS = -(2**63)
_LATEST_MICROS = 2**63 - 1


def build_revision_history(accepted_revisions: DataFrame, cves: DataFrame) -> DataFrame:
    """Return every state of each CVE, numbered from 1 and valid from its `last_modified` until the next state's."""
    incoming = with_entries(accepted_revisions).select(
        *REVISION_KEY_COLUMNS, "arrival.item_id", "matches"
    )
    states = union_by_name(incoming, cves.select(*REVISION_KEY_COLUMNS, "matches"))
    successors = accepted_revisions.selectExpr(
        "cve_id", "previous_last_modified AS last_modified", "last_modified AS next"
    )
    return (
        scan(states, ["cve_id"], ["last_modified"], earlier=count_before())
        .join(successors, REVISION_KEY_COLUMNS, "left")
        .select(
            "cve_id",
            (col("earlier") + 1).cast("int").alias("revision_no"),
            col("last_modified").alias("valid_from"),
            col("next").alias("valid_to"),
            "item_id",
            length("matches").alias("match_count"),
            "matches",
        )
    )


def compute_product_changes(
    accepted_revisions: DataFrame, cves: DataFrame
) -> DataFrame:
    """Return the products whose entries differ in each accepted revision, labeled `added`, `removed` or `changed`."""
    accepted_revisions = materialize(with_entries(accepted_revisions))
    states = union_by_name(
        accepted_revisions.select(*REVISION_KEY_COLUMNS, "matches"),
        cves.select(*REVISION_KEY_COLUMNS, "matches"),
    )
    previous_states = states.toDF(
        "cve_id", "previous_last_modified", "previous_matches"
    )
    old_and_new_entries = (
        accepted_revisions.join(
            previous_states, ["cve_id", "previous_last_modified"], "left"
        )
        .where("NOT matches <=> previous_matches")
        .selectExpr(
            "arrival.item_id",
            "cve_id",
            "posexplode(array(previous_matches, matches)) AS (side, held)",
        )
        .select("item_id", "cve_id", "side", inline("held"))
    )
    entries = old_and_new_entries.groupBy("item_id", "cve_id", *ENTRY_COLUMNS).agg(
        (F.min("side") == 0).alias("before"), (F.max("side") == 1).alias("after")
    )
    change_kind = (
        when(~bool_or("before"), "added")
        .when(~bool_or("after"), "removed")
        .when(bool_or(col("before") != col("after")), "changed")
    )
    changes = entries.groupBy("item_id", *PRODUCT_COLUMNS, "cve_id").agg(
        change_kind.alias("change_kind")
    )
    return changes.where("change_kind IS NOT NULL")


def find_conflicting_revisions(revisions: DataFrame, cves: DataFrame) -> DataFrame:
    """Return the revisions whose stored or incoming copies have different sets of entries."""
    content_hash = sha2(to_json(sorted_distinct(empty_if_null("matches"))), 256).alias(
        "content"
    )
    incoming = (
        with_entries(revisions)
        .select(*REVISION_KEY_COLUMNS, "item_id", content_hash)
        .distinct()
    )
    copies = union_by_name(incoming, cves.select(*REVISION_KEY_COLUMNS, content_hash))
    revision_stats = copies.groupBy(*REVISION_KEY_COLUMNS).agg(
        count("*").alias("copy_count"),
        count_distinct("content").alias("content_count"),
        bool_or(isnull("item_id")).alias("in_stored"),
    )
    return revision_stats.where("content_count > 1")


def _with_validity_periods(
    accepted_revisions: DataFrame, cves: DataFrame, extra_col: Column
) -> DataFrame:
    """Return each state with `extra_col` and its validity period in the table, from `fetched_at` to `replaced_at`.

    A null bound is open-ended. Fetch timestamps may disagree with arrival order, so a state can be
    replaced before it was fetched; `shown` is false in that case.
    """
    states = union_by_name(
        with_products(accepted_revisions).select(
            *REVISION_KEY_COLUMNS, "fetched_at", extra_col
        ),
        cves.select(*REVISION_KEY_COLUMNS, extra_col),
    )
    periods = scan(
        states,
        ["cve_id"],
        ["last_modified"],
        descending=True,
        replaced_at=min_before("fetched_at"),
    )
    return periods.withColumn("shown", expr("coalesce(fetched_at < replaced_at, true)"))


def compute_unmatched_backlog(
    accepted_revisions: DataFrame, cves: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return end-of-day counts of known CVEs, CVEs without entries and changed CVEs for each UTC day `fetches` spans."""
    periods = _with_validity_periods(
        accepted_revisions, cves, isnull("matches").alias("unmatched")
    )
    visible_flag = col("shown").cast("int")

    def make_event(timestamp_col: str, delta: Column, changed_cve: Column) -> Column:
        return struct(
            utc_day_number(timestamp_col).alias("day"),
            delta.alias("step"),
            changed_cve.alias("changed_cve"),
        )

    # The start events of stored rows have a null day, which sorts first.
    start_event = make_event(
        "fetched_at", visible_flag, when(isnotnull("fetched_at"), col("cve_id"))
    )
    end_event = make_event(
        "replaced_at",
        when(isnotnull("replaced_at"), -visible_flag),
        lit(None).cast("string"),
    )
    events = periods.select("unmatched", inline(array(start_event, end_event)))

    fetch_day = utc_day_number("fetched_at")
    calendar = fetches.agg(
        sequence(F.min(fetch_day), F.max(fetch_day)).alias("days")
    ).selectExpr("explode(days) AS day")
    daily_deltas = (
        union_by_name(events, calendar)
        .groupBy("day")
        .agg(
            expr("coalesce(sum(step), 0) AS known"),
            expr("coalesce(sum(step) FILTER (WHERE unmatched), 0) AS unmatched"),
            count_distinct("changed_cve").alias("changed_count"),
        )
    )
    running_totals = scan(
        daily_deltas,
        [],
        ["day"],
        known_before=sum_before("known"),
        unmatched_before=sum_before("unmatched"),
    )
    return running_totals.where("day IS NOT NULL").selectExpr(
        "date_from_unix_date(day) AS report_date",
        "known_before + known AS cve_count",
        "unmatched_before + unmatched AS unmatched_count",
        "changed_count",
    )


def count_cves_known_at_listing(
    packages: DataFrame, accepted_revisions: DataFrame, cves: DataFrame
) -> DataFrame:
    """Count the CVEs referencing each mapped package's product, both as of its listing time and in the final state."""
    periods = _with_validity_periods(
        accepted_revisions, cves, extract_products("matches").alias("products")
    )
    product_intervals = periods.select(
        inline("products"),
        coalesce(unix_micros("fetched_at"), lit(_EARLIEST_MICROS)).alias("opens"),
        coalesce(unix_micros("replaced_at"), lit(_LATEST_MICROS)).alias("closes"),
    )
    final_intervals = product_intervals.where(
        col("closes") == _LATEST_MICROS
    ).withColumn("opens", lit(_EARLIEST_MICROS))
    listings = packages.dropna(subset=PRODUCT_COLUMNS).select(
        "package_id", *PRODUCT_COLUMNS, unix_micros("listed_at").alias("position")
    )
    cve_counts = count_covering_intervals(
        listings.distinct(),
        PRODUCT_COLUMNS,
        known_count=product_intervals,
        final_count=final_intervals,
    )
    return cve_counts.select("package_id", "known_count", "final_count")


def compute_time_to_first_match(revisions: DataFrame, since: datetime) -> DataFrame:
    """Summarize the minutes from publication to first entry per assigner, for CVEs published at or after `since`.

    The median is exact. It is computed from a histogram of wait times to avoid shuffling all of an
    assigner's CVEs to a single task.
    """
    per_cve = (
        with_products(revisions)
        .groupBy("cve_id")
        .agg(
            min_by(struct("assigner", "published"), "arrival").alias("first"),
            F.min(when(isnotnull("matches"), col("last_modified"))).alias("matched_at"),
        )
    )
    elapsed_minutes = floor(seconds_between("first.published", "matched_at") / 60)
    wait_minutes = when(elapsed_minutes < 0, 0).otherwise(elapsed_minutes).alias("wait")
    histogram = (
        per_cve.where(col("first.published") >= since)
        .groupBy("first.assigner", wait_minutes)
        .agg(count("*").alias("cves"), count("matched_at").alias("matched"))
    )
    cumulative = scan(histogram, ["assigner"], ["wait"], shorter=sum_before("matched"))
    cumulative = cumulative.withColumn("desk", struct("assigner"))
    totals = cumulative.groupBy("desk").agg(F.sum("matched").alias("total"))

    def wait_at_index(index_expr: str) -> Column:
        return F.max(
            when(
                expr(f"{index_expr} BETWEEN shorter AND shorter + matched - 1"),
                col("wait"),
            )
        )

    return (
        lookup_join(cumulative, totals, ["desk"])
        .groupBy("assigner")
        .agg(
            F.sum("cves").alias("cve_count"),
            F.sum("matched").alias("matched_count"),
            (
                (wait_at_index("(total - 1) DIV 2") + wait_at_index("total DIV 2")) / 2
            ).alias("median_minutes"),
            F.max("wait").alias("max_minutes"),
        )
    )
