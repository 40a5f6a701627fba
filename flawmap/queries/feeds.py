"""Queries on landed files, the download log and the feed ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, isnotnull, lit, struct

from flawmap.columns import FETCH_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import union_by_name
from flawmap.functions.arrays import length, total_length
from flawmap.functions.feeds import CPE_DICT, CVE_FEED, DICT, FAST, SLOW
from flawmap.operators import feeds
from flawmap.operators.dictionary import entry_cpe_name, count_snapshot_products
from flawmap.operators.schedule import build_poll_schedule
from flawmap.operators.screening import build_broken_file_rows
from flawmap.queries.workspace import (
    AS_OF_YEAR,
    POLLING_START,
    read_accepted_items,
    read_archived_revisions,
    create_seeded_landing,
    create_warehouse,
)
from flawmap.sources.archive import read_documents, read_for_parsing, read_table
from flawmap.sources.cpe_xml import open_dictionaries, read_dictionary_entries
from flawmap.sources.cve_json import open_feeds, read_feed_items
from flawmap.storage.tables import QUARANTINE

# The tier selections that the updater is typically run with.
_SELECTIONS = {"default": [], "fast": [FAST], "slow+dict": [SLOW, DICT]}


def _list_records(
    records: DataFrame,
    output: str | None,
    source_type: str,
    position: str,
    *columns: Column | str
) -> DataFrame:
    """Write corrupt files to the quarantine table and return `columns` for every record."""
    projected = materialize(
        records.select(
            *FETCH_COLUMNS,
            "file_id",
            "intact",
            "broken_body",
            position,
            struct(*columns).alias("row"),
        )
    )
    with create_warehouse(records.sparkSession, output).transaction() as txn:
        txn.append(QUARANTINE, build_broken_file_rows(projected, source_type))
    return projected.where(isnotnull(position)).select("row.*")


def cve_feed_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one row per item of the landed JSON feeds. Truncated or wrong-format files are quarantined instead."""
    items = read_feed_items(
        create_seeded_landing(spark, folder, CVE_FEED).documents(CVE_FEED)
    )
    return _list_records(
        items,
        output,
        CVE_FEED,
        "item_pos",
        *["file_id", "item_pos", "cve_id", "published_date", "last_modified_date"],
        array_size("nodes").alias("node_count"),
        total_length(col("nodes.cpe_match")).alias("entry_count"),
    )


def cpe_dict_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one row per entry of the landed XML dictionaries. Truncated files are quarantined instead."""
    entries = read_dictionary_entries(
        create_seeded_landing(spark, folder, CPE_DICT).files()
    )
    deprecations = get("cpe23_items", 0)["deprecations"]
    return _list_records(
        entries,
        output,
        CPE_DICT,
        "entry_pos",
        *["file_id", "legacy_name", "deprecated"],
        length("cpe23_items").alias("name_count"),
        entry_cpe_name().alias("cpe_name"),
        length(deprecations).alias("deprecation_count"),
        get(get(deprecations, 0)["deprecated_by"], 0)["cpe_name"].alias(
            "deprecated_by"
        ),
    )


def feed_file_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the truncated, empty and wrong-format files per snapshot, and the records in the remaining files."""
    return union_by_name(
        feeds.summarise_file_integrity(
            open_feeds(read_documents(spark, folder, CVE_FEED)), CVE_FEED
        ),
        feeds.summarise_file_integrity(
            open_dictionaries(read_documents(spark, folder, CPE_DICT)), CPE_DICT
        ),
    )


def feed_select(
    spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return the fetched feeds in each typical tier selection, with their polling period and processing rank."""
    urls = read_table(spark, folder, "fetch_log").select("url").distinct()
    selected_feeds = [
        feeds.select_feeds(urls, as_of_year, tiers).select(
            lit(name).alias("selection"), "*"
        )
        for name, tiers in _SELECTIONS.items()
    ]
    return union_by_name(*selected_feeds)


def feed_union(
    spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Combine the items of the yearly and modified feeds and number them in processing order."""
    return feeds.assign_processing_order(
        read_table(spark, folder, "cve_items"), as_of_year
    )


def feed_changed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetched snapshots, excluding those whose ETag shows that they are unchanged."""
    return feeds.filter_changed_snapshots(
        read_table(spark, folder, "fetch_log"),
        read_table(spark, folder, "stored_sources"),
    )


def source_freshness(
    spark: SparkSession, folder: str, as_of: datetime = POLLING_START
) -> DataFrame:
    """Return the time since each configured feed was last checked, and whether it is due."""
    return feeds.compute_freshness(
        read_table(spark, folder, "fetch_log"),
        read_table(spark, folder, "stored_sources"),
        as_of,
    )


def feed_poll_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scheduled feeds that were due in each polling cycle, in processing order."""
    return build_poll_schedule(
        read_table(spark, folder, "fetch_log"),
        read_table(spark, folder, "stored_sources"),
    )


def feed_update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the updates from each download and flag whether its cycle requires a range refresh."""
    accepted = read_accepted_items(spark, folder, "fetch_id")
    product_keys = count_snapshot_products(
        read_for_parsing(spark, folder, "cpe_dict_items")
    )
    return feeds.count_updates(
        read_table(spark, folder, "fetch_log"), accepted, product_keys
    )


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of consecutive failures per feed. The ledger hides these because errors also count as checks."""
    return feeds.find_outages(read_table(spark, folder, "fetch_log"))


def modified_feed_gaps(
    spark: SparkSession,
    folder: str,
    since: datetime = POLLING_START,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Find recent revisions in a yearly feed that the modified feed missed or delivered later."""
    return feeds.find_fast_feed_gaps(
        read_archived_revisions(spark, folder), since, as_of_year
    )
