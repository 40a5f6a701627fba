"""Queries on CPE names and product dictionary snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from flawmap.columns import PRODUCT_KEY_COLUMNS
from flawmap.distributed.rows import union_by_name
from flawmap.operators import dictionary
from flawmap.operators.ranges import vulnerable_ranges
from flawmap.operators.screening import faults, validate_dictionary_items
from flawmap.queries.workspace import create_warehouse
from flawmap.sources.archive import read_for_parsing, read_stored_entries, read_table
from flawmap.storage.tables import QUARANTINE


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_for_parsing(spark, folder, "cpe_dict_items")


def cpe_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every distinct CPE name in the feeds' top-level nodes and in the dictionary into its fields."""
    match_arrays = read_table(spark, folder, "cve_items").select(
        explode("nodes.cpe_match").alias("matches")
    )
    cpe_names = union_by_name(
        match_arrays.select(explode("matches.cpe23_uri").alias("cpe_name")),
        read_table(spark, folder, "cpe_dict_items").select(
            explode("cpe23_items.cpe_name").alias("cpe_name")
        ),
    )
    return dictionary.parse_cpe_names(cpe_names.dropna().distinct())


def cpe_format(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored dictionary with the standard any-version CPE name of each product key."""
    return dictionary.with_any_version_name(
        read_table(spark, folder, "stored_dictionary")
    )


def cpe_dict_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-deprecated entries that have a cpe23 item, with their original CPE name."""
    active_entries = read_table(spark, folder, "cpe_dict_items").where(
        dictionary.is_active()
    )
    return active_entries.select(
        "entry_id", "fetch_id", dictionary.entry_cpe_name().alias("cpe_name")
    ).distinct()


def cpe_dict_violations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid entries in full and return each with its original CPE name and failure reason."""
    warehouse = create_warehouse(spark, output)
    with warehouse.transaction() as txn:
        txn.append(
            QUARANTINE, faults(validate_dictionary_items(_entries(spark, folder)))
        )
    return warehouse.read(QUARANTINE).selectExpr(
        "record_id AS entry_id",
        "fetch_id",
        "subject AS cpe_name",
        "reasons[0] AS reason",
    )


def cpe_dict_redirect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active, valid entries with the CPE name that each resolves to."""
    current_entries = dictionary.filter_current_entries(_entries(spark, folder))
    return current_entries.select(
        "entry_id", "fetch_id", "cpe_name", "redirected"
    ).distinct()


def cpe_dict_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product key of each active, valid entry that resolves to an application."""
    return (
        dictionary.filter_applications(_entries(spark, folder))
        .select("entry_id", "fetch_id", *PRODUCT_KEY_COLUMNS)
        .distinct()
    )


def cpe_dict_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each snapshot's application releases to one row per product key."""
    return dictionary.count_snapshot_products(_entries(spark, folder))


def cpe_dict_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product keys that each snapshot adds or removes, using the stored dictionary as the baseline."""
    return dictionary.diff_snapshots(
        _entries(spark, folder), read_table(spark, folder, "stored_dictionary")
    )


def dict_versions_vulnerable(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every application release in the latest snapshot as vulnerable or not."""
    latest_snapshot = dictionary.get_latest_snapshot(_entries(spark, folder))
    return dictionary.count_release_ranges(
        latest_snapshot, vulnerable_ranges(read_stored_entries(spark, folder))
    )


def deprecation_chain_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the deprecation chain of each name in the latest snapshot to its final name, if there is one."""
    return dictionary.resolve_deprecations(
        dictionary.get_latest_snapshot(read_table(spark, folder, "cpe_dict_items"))
    )
