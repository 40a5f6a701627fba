"""Readers for the archive, a folder of Parquet tables with past downloads, prior state and package listings.

The download and listing tables may contain duplicate rows. Operators deduplicate them where it is
cheapest, which is usually after column pruning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from flawmap.columns import PRODUCT_KEY_COLUMNS
from flawmap.distributed.rows import with_columns_evaluated_once
from flawmap.filesystem import HadoopDirectory
from flawmap.functions.entries import (
    entries_from_json,
    extract_vendor_product_pairs,
    parse_entries_json,
    cast_entry_fields,
)
from flawmap.functions.feeds import CPE_DICT, CVE_FEED
from flawmap.session import derive_session
from flawmap.sources.cpe_xml import CPE23_ITEMS_TYPE
from flawmap.sources.cve_json import NODES_TYPE

FETCH_SCHEMA = "fetch_id bigint, cycle_no bigint, url string, fetched_at timestamp"
DOCUMENT_SCHEMA = f"file_id bigint, {FETCH_SCHEMA}, body string"

SCHEMAS = {
    "fetch_log": f"{FETCH_SCHEMA}, http_status int, etag string",
    "cve_feed_files": DOCUMENT_SCHEMA,
    "cpe_dict_files": DOCUMENT_SCHEMA,
    "cve_items": f"""item_id bigint, {FETCH_SCHEMA}, cve_id string, assigner string, published_date string,
        last_modified_date string, summary string, severity string, nodes {NODES_TYPE}""",
    "cpe_dict_items": f"""entry_id bigint, {FETCH_SCHEMA}, legacy_name string, title string,
        deprecated string, cpe23_items {CPE23_ITEMS_TYPE}""",
    "stored_cves": """cve_id string, published timestamp, last_modified timestamp, matches_json string,
        cpe_pairs array<string>""",
    "stored_dictionary": ", ".join(f"{name} string" for name in PRODUCT_KEY_COLUMNS),
    "stored_sources": "url string, etag string, last_update timestamp, total_updates bigint, source_type string",
    "package_versions": """package_id bigint, repo string, package_name string, package_version string,
        cpe_vendor string, cpe_product string, listed_at timestamp""",
}

# Snapshots fetched after the end of the fetch log that are pending admission checks.
SCHEMAS |= {
    "pending_cve_items": SCHEMAS["cve_items"],
    "pending_dict_items": SCHEMAS["cpe_dict_items"],
}

DOCUMENT_TABLES = {CVE_FEED: "cve_feed_files", CPE_DICT: "cpe_dict_files"}

# Tables of this size benefit from multiple tasks, but may have too few row groups for a parallel scan.
_REPARTITION_MIN_BYTES = 256 << 10
_ROW_GROUP_BYTES = 128 << 20

# Each row holds a whole file, so the default Arrow batch size would send a Python worker thousands of files at once.
_DOCUMENT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` without transforming it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_for_parsing(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if the scan would leave cores idle."""
    df = read_table(spark, folder, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    if (
        not _REPARTITION_MIN_BYTES
        <= HadoopDirectory(spark, folder).size(f"{table_name}.parquet")
        < parallelism * _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(parallelism, "_metadata.row_index").select(*df.columns)


def read_documents(spark: SparkSession, folder: str, source_type: str) -> DataFrame:
    """Read the feed or dictionary files of the snapshots archived as raw documents."""
    return read_for_parsing(
        derive_session(spark, _DOCUMENT_BATCH_SETTINGS),
        folder,
        DOCUMENT_TABLES[source_type],
    )


def read_cve_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CVE items of the snapshots archived as parsed records."""
    return read_for_parsing(spark, folder, "cve_items")


def read_stored_cves(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored CVE table with the warehouse's column names, parsing its JSON matches into typed entries."""
    stored_cves = read_for_parsing(spark, folder, "stored_cves")
    parsed = with_columns_evaluated_once(
        stored_cves, matches=entries_from_json("matches_json")
    )
    return parsed.select(
        "cve_id",
        "published",
        "last_modified",
        "matches",
        extract_vendor_product_pairs("matches").alias("cpe_pairs"),
    )


def read_stored_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored CVEs into one row per entry: `cve_id`, `published`, `entry_pos` and the 12 entry fields."""
    exploded_entry = posexplode(parse_entries_json("matches_json")).alias(
        "entry_pos", "slots"
    )
    entries = read_for_parsing(spark, folder, "stored_cves").select(
        "cve_id", "published", exploded_entry
    )
    return entries.select(
        "cve_id", "published", "entry_pos", *cast_entry_fields(col("slots"))
    )
