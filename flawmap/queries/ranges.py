"""Queries on the version ranges of the stored CVEs."""

from pyspark.sql import DataFrame, SparkSession

from flawmap.columns import ENTRY_COLUMNS, PRODUCT_COLUMNS, RANGE_BOUND_COLUMNS
from flawmap.operators import ranges
from flawmap.plans.cves import apply_items
from flawmap.plans.options import UpdateOptions
from flawmap.queries.workspace import create_seeded_warehouse
from flawmap.sources.archive import read_cve_items, read_stored_entries
from flawmap.storage.tables import CVES, RANGE_CHANGES, VULNERABLE_CPES


def vulnerable_cpes_rebuild(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the compact table of vulnerable version ranges per product key."""
    return create_seeded_warehouse(spark, folder, output, VULNERABLE_CPES).read(
        VULNERABLE_CPES
    )


def vulnerable_cpes_incremental(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the unpacked items, update the range table incrementally and return the added and removed ranges."""
    warehouse = create_seeded_warehouse(spark, folder, output, CVES, VULNERABLE_CPES)
    with warehouse.transaction() as txn:
        apply_items(
            txn,
            read_cve_items(spark, folder),
            UpdateOptions(publish_range_changes=True),
        )
    return warehouse.read(RANGE_CHANGES)


def matches_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored JSON matches into a typed table with one row per entry."""
    return read_stored_entries(spark, folder).select(
        "cve_id", "entry_pos", *ENTRY_COLUMNS
    )


def range_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return every distinct product key and range across all CVEs, before pruning."""
    return read_stored_entries(spark, folder).select(*ENTRY_COLUMNS).distinct()


def covering_end_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per product key, the highest version up to which some CVE marks all versions as vulnerable."""
    return ranges.compute_covering_ends(read_stored_entries(spark, folder))


def range_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Return every distinct range with its source CVEs, and whether it is kept or why it is pruned."""
    return ranges.explain_pruning(read_stored_entries(spark, folder))


def range_union_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each product key's ranges into a minimal set of disjoint ranges."""
    return ranges.merge_overlapping(read_stored_entries(spark, folder))


def open_ended_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with CVEs whose version range has no upper bound."""
    return ranges.find_open_ended_products(read_stored_entries(spark, folder))


def empty_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries that no version can satisfy, so that they can be reported to their authors."""
    unsatisfiable = ranges.find_unsatisfiable_entries(
        read_stored_entries(spark, folder)
    )
    return unsatisfiable.select(
        "cve_id", "entry_pos", *PRODUCT_COLUMNS, *RANGE_BOUND_COLUMNS, "reason"
    )
