"""Parsing of CVE feed documents: JSON objects whose `CVE_Items` array holds one record per CVE."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, posexplode_outer, when

from flawmap.distributed.rows import with_columns_evaluated_once
from flawmap.functions.matches import VERSION_BOUND_FIELDS


def _nodes_type(operator_field: str, uri_field: str, bound_fields: list[str]) -> str:
    match_ddl = ", ".join(
        [
            "vulnerable boolean",
            *(f"{field} string" for field in [uri_field, *bound_fields]),
        ]
    )
    node_ddl = (
        f"{operator_field} string, negate boolean, cpe_match array<struct<{match_ddl}>>"
    )
    return f"array<struct<{node_ddl}, children array<struct<{node_ddl}>>>>"


# The configuration tree schema, once with the feed's JSON keys and once with the library's column names.
_FEED_BOUNDS = [
    "versionStartIncluding",
    "versionStartExcluding",
    "versionEndIncluding",
    "versionEndExcluding",
]
_FEED_NODES_TYPE = _nodes_type("operator", "cpe23Uri", _FEED_BOUNDS)
NODES_TYPE = _nodes_type("node_operator", "cpe23_uri", VERSION_BOUND_FIELDS)

# Core item fields used to build the tables.
ITEM_SCHEMA = f"""
    cve struct<CVE_data_meta struct<ID string>>,
    configurations struct<nodes {_FEED_NODES_TYPE}>,
    publishedDate string,
    lastModifiedDate string,
    _corrupt_record string
"""

# Descriptive item fields. They are parsed only for jobs that use them, and never make an item invalid.
DESCRIPTION_SCHEMA = """
    cve struct<
        CVE_data_meta struct<ASSIGNER string>,
        description struct<description_data array<struct<value string>>>>,
    impact struct<baseMetricV3 struct<cvssV3 struct<baseSeverity string>>>
"""

# The key is random so that a body cannot close the envelope early or spoof its end marker.
_SENTINEL_FIELD = f"seal{uuid.uuid4().hex}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<struct<CVE_Items array<string>, {_SENTINEL_FIELD} boolean>>, _corrupt_record string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def _parse_with_envelope(body_column: str) -> Column:
    """Parse a body wrapped in an envelope, since Spark otherwise ignores anything after the first JSON value."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        body_column,
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON)


def open_feeds(documents: DataFrame) -> DataFrame:
    """Parse each row's `body`, adding an `intact` flag and `records`, the raw JSON of each item.

    A body is intact if it is exactly one complete JSON object with a `CVE_Items` array. Any other body has
    null `records`, so a truncated file is never mistaken for a valid file with fewer items.
    """
    envelope_array = f"_envelope.{_SENTINEL_FIELD}"
    is_intact = f"""coalesce(
        _envelope._corrupt_record IS NULL AND array_size({envelope_array}) = 2 AND get({envelope_array}, 1).{_SENTINEL_FIELD}
        AND get({envelope_array}, 0).CVE_Items IS NOT NULL, false)"""
    return with_columns_evaluated_once(
        documents, _envelope=_parse_with_envelope("body")
    ).selectExpr(
        *documents.columns,
        f"{is_intact} AS intact",
        f"if({is_intact}, {envelope_array}[0].CVE_Items, NULL) AS records",
    )


def read_feed_items(documents: DataFrame) -> DataFrame:
    """Return one row per item, with its file's columns, `item_pos`, its JSON `record` and the parsed item columns.

    A file with no items produces one row with null `item_pos`. If it is corrupt, `broken_body` holds its body.
    Items are parsed individually, so a type mismatch affects only the item that contains it. That item gets null
    `nodes`, which makes it invalid and prevents it from being treated as a revision that withdraws its matches.
    """
    file_columns = [name for name in documents.columns if name != "body"]
    files = open_feeds(documents).withColumn(
        "broken_body", when(~col("intact"), col("body"))
    )
    exploded_record = posexplode_outer("records").alias("item_pos", "record")
    records = files.select(*file_columns, "intact", "broken_body", exploded_record)
    parsed = with_columns_evaluated_once(
        records, _item=from_json("record", ITEM_SCHEMA, _STRICT_JSON)
    )
    return parsed.withColumn(
        "_about", from_json("record", DESCRIPTION_SCHEMA)
    ).selectExpr(
        *records.columns,
        "_item.cve.CVE_data_meta.ID AS cve_id",
        "_item.publishedDate AS published_date",
        "_item.lastModifiedDate AS last_modified_date",
        f"CAST(if(_item._corrupt_record IS NULL, _item.configurations.nodes, NULL) AS {NODES_TYPE}) AS nodes",
        "_about.cve.CVE_data_meta.ASSIGNER AS assigner",
        "get(_about.cve.description.description_data, 0).value AS summary",
        "_about.impact.baseMetricV3.cvssV3.baseSeverity AS severity",
    )
