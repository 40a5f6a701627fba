"""The product dictionary: validating entries, resolving deprecations and comparing snapshots."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    col,
    count_distinct,
    flatten,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)

from flawmap.columns import PRODUCT_KEY_COLUMNS
from flawmap.distributed.graphs import resolve_chains
from flawmap.distributed.intervals import count_covering_intervals
from flawmap.distributed.rows import (
    with_columns_evaluated_once,
    lookup_join,
    compute_net_changes,
    union_by_name,
)
from flawmap.distributed.scans import max_before, scan
from flawmap.functions import cpe
from flawmap.functions.arrays import length, empty_if_null
from flawmap.functions.versions import version_key
from flawmap.operators.ranges import with_span


def _first_cpe23_item() -> Column:
    """Return an entry's first cpe23 item. Any others are ignored."""
    return get("cpe23_items", 0)


def entry_cpe_name() -> Column:
    """Return an entry's own CPE name."""
    return _first_cpe23_item()["cpe_name"]


def successor_names() -> Column:
    """Return all non-null CPE names that an entry's deprecations point to."""
    targets = flatten(
        array_compact(
            empty_if_null(_first_cpe23_item()["deprecations"]["deprecated_by"])
        )
    )
    return array_compact(targets["cpe_name"])


def is_active() -> Column:
    """Check that an entry has a cpe23 item and is not marked with exactly `deprecated="true"`."""
    return ~col("deprecated").eqNullSafe("true") & (length("cpe23_items") > 0)


@cache
def _build_validation_columns() -> tuple[Column, dict[str, Column]]:
    deprecations = _first_cpe23_item()["deprecations"]
    targets = get(deprecations, 0)["deprecated_by"]
    is_redirected = length(deprecations) > 0
    effective_name = when(is_redirected, get(targets, 0)["cpe_name"]).otherwise(
        entry_cpe_name()
    )
    validation_error = (
        when(length(deprecations) > 1, "many_deprecations")
        .when(is_redirected & (length(targets) != 1), "target_count")
        .when(length(get(targets, 0)["child_elements"]) > 0, "target_children")
        .when(effective_name.isNull(), "missing_name")
        .when(~cpe.is_well_formed(col("fields")), "bad_name")
    )
    validation_columns = {
        "active": is_active(),
        "redirected": is_redirected,
        "cpe_name": effective_name,
        "fault": when(is_active(), validation_error),
    }
    return cpe.split_name(effective_name), validation_columns


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add `active`, `fault` (null if valid or inactive), `redirected`, `cpe_name` and its split `fields`.

    `cpe_name` is the entry's effective name: its successor's if it has a deprecation, otherwise its own.
    Redirects are followed for one hop only, without checking that the successor exists.
    """
    fields, validation_columns = _build_validation_columns()
    return with_columns_evaluated_once(entries, fields=fields).withColumns(
        validation_columns
    )


def filter_current_entries(entries: DataFrame) -> DataFrame:
    """Validate the entries and keep those that are active and valid."""
    return validate_entries(entries).where("active AND fault IS NULL")


def application_key() -> Column:
    """Return the product key of a validated entry if it is an active, valid application, otherwise null."""
    fields = col("fields")
    is_current_application = (
        col("active")
        & isnull("fault")
        & (cpe.field(fields, "cpe_part") == cpe.APPLICATION)
    )
    return when(
        is_current_application, struct(*cpe.select_fields(fields, PRODUCT_KEY_COLUMNS))
    )


def filter_applications(entries: DataFrame) -> DataFrame:
    """Keep the current entries that are applications and add their product key columns."""
    fields = col("fields")
    applications = filter_current_entries(entries).where(
        cpe.field(fields, "cpe_part") == cpe.APPLICATION
    )
    return applications.select("*", *cpe.select_fields(fields, PRODUCT_KEY_COLUMNS))


def count_snapshot_products(entries: DataFrame) -> DataFrame:
    """Count the distinct entries per snapshot and application product key."""
    grouped_entries = filter_applications(entries).groupBy(
        "fetch_id", *PRODUCT_KEY_COLUMNS
    )
    return grouped_entries.agg(count_distinct("entry_id").alias("entry_count"))


def get_latest_snapshot(entries: DataFrame) -> DataFrame:
    """Return the entries of the most recently fetched snapshot."""
    return entries.where(col("fetch_id") == entries.agg(F.max("fetch_id")).scalar())


def diff_snapshots(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the product keys that each snapshot adds or removes. The first is compared with `dictionary`."""
    snapshots = scan(
        entries.select("fetch_id").distinct(),
        [],
        ["fetch_id"],
        previous=max_before("fetch_id"),
    )
    # A key contributes +1 to its own snapshot and -1 to the next. The dictionary acts as a snapshot with a null id.
    snapshot_deltas = union_by_name(
        snapshots.selectExpr(
            "named_struct('id', fetch_id) AS holder", "fetch_id", "1 AS step"
        ),
        snapshots.selectExpr(
            "named_struct('id', previous) AS holder", "fetch_id", "-1 AS step"
        ),
    )
    product_keys = union_by_name(
        filter_applications(entries)
        .select("fetch_id", *PRODUCT_KEY_COLUMNS)
        .distinct(),
        dictionary,
    )
    keys_by_snapshot = product_keys.selectExpr(
        "named_struct('id', fetch_id) AS holder", *PRODUCT_KEY_COLUMNS
    )
    return compute_net_changes(
        lookup_join(keys_by_snapshot, snapshot_deltas, ["holder"], "inner"),
        ["fetch_id", *PRODUCT_KEY_COLUMNS],
    )


def resolve_deprecations(entries: DataFrame) -> DataFrame:
    """Follow each deprecation chain in one snapshot and classify it as `resolved`, `dangling` or `loop`.

    If a name has several successors, the lexicographically smallest is used.
    """
    names = entries.select(
        entry_cpe_name().alias("name"), array_min(successor_names()).alias("successor")
    )
    names = names.where("name IS NOT NULL")
    edges = names.where("successor IS NOT NULL").groupBy("name").agg(F.min("successor"))
    known_names = names.selectExpr("name AS last", "true AS listed").distinct()
    return lookup_join(resolve_chains(edges), known_names, ["last"]).selectExpr(
        "node AS cpe_name",
        "CASE WHEN last IS NULL THEN 'loop' WHEN listed THEN 'resolved' ELSE 'dangling' END AS outcome",
        "last AS final_name",
        "CAST(hops AS int) AS hop_count",
    )


def count_release_ranges(entries: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each application release in `entries`, count the ranges with the same product key that contain it."""
    fields = col("fields")
    pinned_entries = filter_applications(entries).where(cpe.is_pinned(fields))
    releases = pinned_entries.select(
        *PRODUCT_KEY_COLUMNS, cpe.release_version(fields).alias("release_version")
    ).distinct()
    points = releases.withColumn("position", version_key("release_version"))
    range_counts = count_covering_intervals(
        points, PRODUCT_KEY_COLUMNS, range_count=with_span(ranges)
    )
    return range_counts.selectExpr(
        *PRODUCT_KEY_COLUMNS,
        "release_version",
        "range_count",
        "range_count > 0 AS vulnerable"
    )


def parse_cpe_names(cpe_names: DataFrame) -> DataFrame:
    """Add `field_count` and the eleven fields of `cpe_name`; the fields are null for a malformed name."""
    split_names = with_columns_evaluated_once(
        cpe_names, _fields=cpe.split_name(col("cpe_name"))
    )
    fields = when(cpe.is_well_formed(col("_fields")), col("_fields"))
    parsed_columns = [
        size("_fields").alias("field_count"),
        *cpe.select_fields(fields, cpe.NAME_FIELDS),
    ]
    return split_names.select(*cpe_names.columns, *parsed_columns)


def with_any_version_name(dictionary: DataFrame) -> DataFrame:
    """Add `cpe_name`, the standard CPE name that matches all versions of an application product key."""
    field_values = {
        "cpe_part": lit(cpe.APPLICATION),
        **{name: col(name) for name in PRODUCT_KEY_COLUMNS},
    }
    return dictionary.withColumn("cpe_name", cpe.format_name(field_values))
