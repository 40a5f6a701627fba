"""Build the table of vulnerable version ranges from CVE entries, and report on those ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from flawmap.columns import ENTRY_COLUMNS, PRODUCT_COLUMNS, PRODUCT_KEY_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import (
    with_columns_evaluated_once,
    lookup_join,
    compute_net_changes,
    union_by_name,
    null_safe_anti_join,
)
from flawmap.distributed.scans import max_before, scan, sum_before
from flawmap.functions.versions import (
    boundary_key,
    range_upper_bound,
    range_lower_bound,
    version_key,
)


def explode_entries(cves: DataFrame) -> DataFrame:
    """Explode `matches` to one row per entry, with the other CVE columns, `entry_pos` and the twelve entry fields."""
    entries = cves.select("*", posexplode("matches").alias("entry_pos", "_entry"))
    return entries.select("*", "_entry.*").drop("matches", "cpe_pairs", "_entry")


def select_closed_ranges(entries: DataFrame) -> DataFrame:
    """Return the entries that have an end version, including duplicates.

    Pruning only removes ranges contained in another range, so these cover exactly the same versions as
    `vulnerable_ranges`. This is the cheaper option when the number of ranges does not matter.
    """
    return entries.where("end_version IS NOT NULL").select(*ENTRY_COLUMNS)


def compute_covering_ends(entries: DataFrame) -> DataFrame:
    """Return each product key's covering end: the highest end version among its entries with no start version."""
    sortable_end = struct(version_key("end_version"), "end_version")
    covering_end = when(
        isnull("start_version") & isnotnull("end_version"), sortable_end
    )
    return entries.groupBy(*PRODUCT_KEY_COLUMNS).agg(
        F.max(covering_end)["end_version"].alias("covering_end_version"),
        count("*").alias("entry_count"),
    )


def count_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct entries that have an end version, with their number of occurrences as `entry_count`."""
    return (
        select_closed_ranges(entries)
        .groupBy(*ENTRY_COLUMNS)
        .agg(count("*").alias("entry_count"))
    )


def compute_entry_deltas(cves: DataFrame, *group_cols: str) -> DataFrame:
    """Return the net `step` of each entry that has an end version, omitting entries that net to zero.

    Input CVE rows have a `step` of 1 for an insert and -1 for a delete.
    """
    entries = explode_entries(cves.select(*group_cols, "step", "matches")).where(
        "end_version IS NOT NULL"
    )
    return (
        entries.groupBy(*group_cols, *ENTRY_COLUMNS)
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )


def apply_entry_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply `deltas` to `counts`. `change_kind` is `added` if a count was zero and `removed` if it drops to zero."""
    sum_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("entry_count", "step")
    ]
    change_kind_expr = "CASE WHEN entry_count = 0 THEN 'added' WHEN entry_count + step = 0 THEN 'removed' END AS change_kind"
    return (
        union_by_name(counts, deltas)
        .groupBy(*ENTRY_COLUMNS)
        .agg(*sum_aggs)
        .selectExpr(
            *ENTRY_COLUMNS, change_kind_expr, "entry_count + step AS entry_count"
        )
    )


def with_end_key(ranges: DataFrame) -> DataFrame:
    """Add `end_key`, the sort key of the end version, unless the column already exists."""
    return (
        ranges
        if "end_key" in ranges.columns
        else ranges.withColumn("end_key", version_key("end_version"))
    )


def mark_covered(keyed_ranges: DataFrame, covering_ranges: DataFrame) -> DataFrame:
    """Add `covered`: whether a range's `end_key` is below its product key's covering end in `covering_ranges`.

    Uses an aggregate and a join to avoid skew: a window would send all of a kernel's ranges to a single task.
    """
    open_start_ranges = with_end_key(covering_ranges.where("start_version IS NULL"))
    covering_ends = open_start_ranges.groupBy(*PRODUCT_KEY_COLUMNS).agg(
        F.max("end_key").alias("_cover")
    )
    is_covered = expr("coalesce(end_key < _cover, false)")
    return (
        lookup_join(keyed_ranges, covering_ends, PRODUCT_KEY_COLUMNS)
        .withColumn("covered", is_covered)
        .drop("_cover")
    )


def _with_covered(ranges: DataFrame) -> DataFrame:
    keyed_ranges = materialize(with_end_key(ranges))
    return mark_covered(keyed_ranges, keyed_ranges)


def vulnerable_ranges(entries: DataFrame) -> DataFrame:
    """Return the distinct entries with an end version that is not below their product key's covering end.

    Exclusion flags are ignored, ties are kept, and overlapping ranges are neither merged nor trimmed.
    """
    return (
        _with_covered(select_closed_ranges(entries).distinct())
        .where("NOT covered")
        .select(*ENTRY_COLUMNS)
    )


def explain_pruning(entries: DataFrame) -> DataFrame:
    """Return each distinct entry with its `verdict` (`kept`, `covered` or `no_end`), CVE count and earliest CVE."""
    entry_cves = entries.select(*ENTRY_COLUMNS, "published", "cve_id").distinct()
    ranges = entry_cves.groupBy(*ENTRY_COLUMNS).agg(
        count("*").alias("cve_count"),
        F.min(struct("published", "cve_id"))["cve_id"].alias("first_cve_id"),
    )
    pruning_status = (
        when(isnull("end_version"), "no_end")
        .when(col("covered"), "covered")
        .otherwise("kept")
    )
    return _with_covered(ranges).select(
        *ENTRY_COLUMNS, pruning_status.alias("verdict"), "cve_count", "first_cve_id"
    )


def diff_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ranges present in only one of two range tables, with `change_kind` set to `added` or `removed`."""
    return compute_net_changes(
        union_by_name(
            before.withColumn("step", lit(-1)), after.withColumn("step", lit(1))
        ),
        ENTRY_COLUMNS,
    )


def prune_incrementally(
    current_ranges: DataFrame, candidate_ranges: DataFrame, entry_changes: DataFrame
) -> DataFrame:
    """Return the range changes, in the format of `diff_ranges`, for product keys whose covering end may have changed.

    `current_ranges` holds the range table's rows for those keys, `candidate_ranges` the ranges that may have been
    covered until now, and `entry_changes` the ranges newly or no longer listed by any CVE, with their `change_kind`.
    """
    combined = union_by_name(
        current_ranges.withColumn("was_kept", lit(True)),
        candidate_ranges.select(*ENTRY_COLUMNS),
        entry_changes.select(*ENTRY_COLUMNS, "change_kind"),
    )
    is_active = expr("count_if(change_kind = 'removed') = 0 AS is_stated")
    keyed_ranges = materialize(
        with_end_key(
            combined.groupBy(*ENTRY_COLUMNS).agg(
                is_active, expr("count(was_kept) > 0 AS was_kept")
            )
        )
    )
    changed_ranges = mark_covered(keyed_ranges, keyed_ranges.where("is_stated")).where(
        "was_kept != (is_stated AND NOT covered)"
    )
    return changed_ranges.selectExpr(
        *ENTRY_COLUMNS, "if(was_kept, 'removed', 'added') AS change_kind"
    )


def apply_range_changes(ranges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to `ranges`. The operation is idempotent."""
    return null_safe_anti_join(ranges, changes, ENTRY_COLUMNS).unionByName(
        changes.where("change_kind = 'added'").select(*ENTRY_COLUMNS)
    )


def with_span(ranges: DataFrame) -> DataFrame:
    """Add half-open interval bounds: a range contains a version if `opens <= version_key < closes`."""
    return with_columns_evaluated_once(
        ranges, opens=range_lower_bound(), closes=range_upper_bound()
    )


def merge_overlapping(entries: DataFrame) -> DataFrame:
    """Merge the entries that have an end version into the minimal set of disjoint ranges per product key.

    Ranges merge if they overlap or meet at a version that one of them includes. If a bound has several equivalent
    version strings, the smallest is used. `range_count` is the number of distinct entries merged.
    """
    bounds = _aggregate_bounds_by_version(
        with_span(select_closed_ranges(entries).distinct()).where("opens < closes")
    )
    open_count = col("opens_at") + col("opens_above")
    net_delta = open_count - col("closes_at") - col("closes_above")
    # A merged range starts or ends where the number of active ranges just below, at or just above a version is zero.
    merged_bounds = (
        scan(
            bounds,
            PRODUCT_KEY_COLUMNS,
            ["key"],
            below=sum_before(net_delta),
            opened=sum_before(open_count),
        )
        .withColumn("at", expr("below + opens_at - closes_at"))
        .withColumn("above", expr("at + opens_above - closes_above"))
        .where("least(below, at, above) = 0")
    )
    is_start = expr("(below = 0 AND at > 0) OR (at = 0 AND above > 0)")
    is_end = expr("(below > 0 AND at = 0) OR (at > 0 AND above = 0)")
    start_bound = when(
        is_start, struct("key", "start_version", expr("at = 0 AS excluded"), "opened")
    )
    return (
        scan(
            merged_bounds, PRODUCT_KEY_COLUMNS, ["key"], earlier=max_before(start_bound)
        )
        .where(is_end)
        .withColumn(
            "start", when(col("below") == 0, start_bound).otherwise(col("earlier"))
        )
        .selectExpr(
            *PRODUCT_KEY_COLUMNS,
            "start.start_version",
            "end_version",
            "start.excluded AS start_version_excluded",
            "at = 0 AS end_version_excluded",
            "opened + opens_at - start.opened AS range_count",
        )
    )


def _aggregate_bounds_by_version(spans: DataFrame) -> DataFrame:
    """Count the spans that open or close at or just above each version `key`, per product key.

    Also returns the smallest start and end version strings for each `key`.
    """
    bounds = spans.select(
        "*", posexplode(array("opens", "closes")).alias("is_end", "bound")
    )
    return (
        bounds.withColumn("key", boundary_key("bound"))
        .groupBy(*PRODUCT_KEY_COLUMNS, "key")
        .agg(
            expr("count_if(is_end = 0 AND bound = key) AS opens_at"),
            expr("count_if(is_end = 0 AND bound > key) AS opens_above"),
            expr("count_if(is_end = 1 AND bound = key) AS closes_at"),
            expr("count_if(is_end = 1 AND bound > key) AS closes_above"),
            expr("min(if(is_end = 0, start_version, NULL)) AS start_version"),
            expr("min(if(is_end = 1, end_version, NULL)) AS end_version"),
        )
    )


def find_open_ended_products(entries: DataFrame) -> DataFrame:
    """Return the products that have entries with no end version. The range table excludes such entries."""
    is_open = isnull("end_version")
    sortable_start = struct(version_key("start_version"), "start_version")
    per_cve = entries.groupBy(*PRODUCT_COLUMNS, "cve_id").agg(
        bool_or(is_open).alias("open"),
        bool_or(~is_open).alias("closed"),
        bool_or(is_open & isnull("start_version")).alias("all_versions"),
        F.min(when(is_open & isnotnull("start_version"), sortable_start)).alias(
            "start"
        ),
    )
    per_product = per_cve.groupBy(*PRODUCT_COLUMNS).agg(
        count_if("open").alias("cve_count"),
        bool_or("all_versions").alias("all_versions"),
        F.min("start")["start_version"].alias("lowest_start"),
        bool_or("closed").alias("in_range_table"),
    )
    return per_product.where("cve_count > 0")


def find_unsatisfiable_entries(entries: DataFrame) -> DataFrame:
    """Return the entries whose version range is empty, with the `reason`: `inverted` or `excluded_point`."""
    bounded_entries = with_span(
        entries.where("start_version IS NOT NULL AND end_version IS NOT NULL")
    )
    reason = when(boundary_key("opens") > boundary_key("closes"), "inverted").otherwise(
        "excluded_point"
    )
    return bounded_entries.where("opens >= closes").withColumn("reason", reason)
