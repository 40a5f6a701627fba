"""Queries on individual CVE records: validation faults, CPE matches and the matches retained after simplification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, inline

from flawmap.columns import ENTRY_COLUMNS
from flawmap.functions.arrays import length, sorted_distinct, value_counts
from flawmap.functions.matches import RAW_FIELDS
from flawmap.operators import items
from flawmap.operators.items import MATCH_POSITION
from flawmap.operators.screening import faults, validate_cve_items
from flawmap.queries.workspace import read_archived_revisions, create_warehouse
from flawmap.sources.archive import read_cve_items, read_table
from flawmap.storage.tables import QUARANTINE


def cve_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's CVE id and its published and last-modified timestamps, which are null if unparseable."""
    headers = items.with_header(read_table(spark, folder, "cve_items"))
    return headers.select("item_id", "cve_id", "published", "last_modified").distinct()


def match_violations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid items in full and return the fault count per item and reason."""
    warehouse = create_warehouse(spark, output)
    with warehouse.transaction() as txn:
        txn.append(
            QUARANTINE, faults(validate_cve_items(read_cve_items(spark, folder)))
        )
    reason_counts = warehouse.read(QUARANTINE).select(
        "record_id", "subject", inline(value_counts(col("reasons")))
    )
    return reason_counts.selectExpr(
        "record_id AS item_id",
        "label AS reason",
        "subject AS cve_id",
        "occurrences AS fault_count",
    )


def cve_or_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per raw match in a top-level OR node of any item."""
    matches = items.explode_or_matches(
        items.validate_items(read_cve_items(spark, folder))
    )
    return matches.select(
        *MATCH_POSITION, "cve_id", *(f"match.{name}" for name in RAW_FIELDS)
    ).distinct()


def match_version_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version range and range kind of each raw match with a well-formed CPE name."""
    return items.extract_match_ranges(read_cve_items(spark, folder))


def match_wildcard_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of matches that use a wildcard version and specify bounds instead."""
    return (
        match_version_ranges(spark, folder)
        .where("range_kind = 'wildcard'")
        .drop("range_kind")
    )


def match_pinned_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single-release ranges of matches that pin a version."""
    return (
        match_version_ranges(spark, folder)
        .where("range_kind = 'pinned'")
        .drop("range_kind")
    )


def match_usable(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product key and range of each match in a valid item that marks packaged software as vulnerable."""
    return (
        items.explode_usable_matches(read_cve_items(spark, folder))
        .select(*MATCH_POSITION, "cve_id", *ENTRY_COLUMNS)
        .distinct()
    )


def cve_match_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid item's timestamps, entry counts and distinct products."""
    summaries = items.with_entries(read_archived_revisions(spark, folder)).select(
        "item_id",
        "cve_id",
        "published",
        "last_modified",
        length("matches").alias("match_count"),
        length(sorted_distinct("matches")).alias("distinct_count"),
        array_join("cpe_pairs", ",").alias("cpe_pairs"),
    )
    return summaries.distinct()


def cve_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid item and distinct `vendor:product` pair in its entries."""
    revisions = items.with_products(read_archived_revisions(spark, folder))
    return revisions.select(
        "item_id", "cve_id", explode("cpe_pairs").alias("cpe_pair")
    ).distinct()


def match_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each assigner's usable matches, and its dropped matches by reason."""
    return items.build_drop_report(read_cve_items(spark, folder))
