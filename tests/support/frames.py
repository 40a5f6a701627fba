"""Helpers that build test DataFrames from the rows created by `records`."""

import json

from flawmap.functions.entries import entries_from_json, extract_vendor_product_pairs
from flawmap.sources.archive import SCHEMAS
from flawmap.storage.tables import VULNERABLE_CPES
from tests.support.records import START, day, make_fetch


def make_table_df(spark, table_name, rows):
    return spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(2)


def items(spark, *rows, first_id=1):
    """Build a `cve_items` DataFrame with one fetch per item, in the given order."""
    return make_table_df(
        spark,
        "cve_items",
        [
            {"item_id": n, **make_fetch(n), **row}
            for n, row in enumerate(rows, first_id)
        ],
    )


def make_entries_df(spark, *rows):
    """Build a DataFrame of dictionary entries, all in the same snapshot by default."""
    return make_table_df(
        spark,
        "cpe_dict_items",
        [{"entry_id": n, **make_fetch(1), **row} for n, row in enumerate(rows, 1)],
    )


def documents(spark, *rows):
    return make_table_df(spark, "cve_feed_files", rows)


def attempts(spark, *rows):
    """Build a fetch log for the modified feed from `(fetch_id, status, etag)` tuples."""
    return make_table_df(
        spark,
        "fetch_log",
        [
            {**make_fetch(n), "http_status": status, "etag": etag}
            for n, status, etag in rows
        ],
    )


def make_ranges_df(spark, *rows):
    return spark.createDataFrame(rows, VULNERABLE_CPES.ddl).coalesce(2)


def make_cves_df(spark, *rows):
    """Build a CVE DataFrame from `(cve_id, modified_day, *entries)` tuples."""
    stored_rows = [
        (cve_id, START, day(n), json.dumps(entries) if entries else None, None)
        for cve_id, n, *entries in rows
    ]
    parsed_df = make_table_df(spark, "stored_cves", stored_rows).withColumn(
        "matches", entries_from_json("matches_json")
    )
    return parsed_df.withColumn(
        "cpe_pairs", extract_vendor_product_pairs("matches")
    ).drop("matches_json")
