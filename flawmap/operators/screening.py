"""Validate delivered data and prune its columns in a single pass, before any table is written.

A *validated* row has the quarantine table's columns, with empty `reasons` if it passed validation. Only invalid
rows retain the full `record`; valid rows keep just the columns that downstream tables need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from flawmap.columns import FETCH_COLUMNS, REVISION_KEY_COLUMNS
from flawmap.functions.feeds import CPE_DICT, CVE_FEED
from flawmap.operators.dictionary import (
    application_key,
    validate_entries,
    entry_cpe_name,
)
from flawmap.operators.items import validate_items
from flawmap.sources.cpe_xml import read_dictionary_entries
from flawmap.sources.cve_json import read_feed_items
from flawmap.storage.tables import QUARANTINE

BROKEN_FILE = "broken_file"

_REVISION_COLUMNS = [*REVISION_KEY_COLUMNS, "published", "or_matches", "arrival"]
_ENTRY_COLUMNS = ["legacy_name", "title", "deprecated", "cpe23_items"]
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def serialize_record(columns: list[str]) -> Column:
    """Serialize the given columns losslessly as one JSON object."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def _to_validated_rows(
    df: DataFrame,
    source_type: str,
    *extra_columns: Column | str,
    record: Column,
    **column_values: Column
) -> DataFrame:
    padded = QUARANTINE.pad(
        df.withColumns({"source_type": lit(source_type), **column_values})
    )
    with_record = padded.withColumn("record", when(size("reasons") > 0, record))
    return with_record.select(
        *dict.fromkeys([*QUARANTINE.columns, *FETCH_COLUMNS]), *extra_columns
    )


def _file_error_reasons(position_column: str, record_reasons: Column) -> Column:
    is_broken = ~col("intact")
    is_empty = isnull(position_column)
    return (
        when(is_broken, array(lit(BROKEN_FILE)))
        .when(is_empty, array())
        .otherwise(record_reasons)
    )


def validate_feed_files(documents: DataFrame) -> DataFrame:
    """Return one validated row per item in the feed files, plus one for each file without items."""
    return _to_validated_rows(
        validate_items(read_feed_items(documents)),
        CVE_FEED,
        "intact",
        *_REVISION_COLUMNS,
        record_pos=col("item_pos"),
        subject=col("cve_id"),
        reasons=_file_error_reasons("item_pos", col("faults")),
        record=coalesce("broken_body", "record"),
    )


def validate_cve_items(items: DataFrame) -> DataFrame:
    """Return one validated row per parsed CVE item."""
    return _to_validated_rows(
        validate_items(items),
        CVE_FEED,
        *_REVISION_COLUMNS,
        record_id=col("item_id"),
        subject=col("cve_id"),
        reasons=col("faults"),
        record=serialize_record(items.columns),
    )


def validate_dictionary_files(documents: DataFrame) -> DataFrame:
    """Return one validated row per entry in the dictionary files, with `product_key` set for valid applications."""
    return _to_validated_rows(
        validate_entries(read_dictionary_entries(documents)),
        CPE_DICT,
        "intact",
        "active",
        application_key().alias("product_key"),
        record_pos=col("entry_pos"),
        subject=entry_cpe_name(),
        reasons=_file_error_reasons("entry_pos", array_compact(array("fault"))),
        record=when(col("intact"), serialize_record(_ENTRY_COLUMNS)).otherwise(
            col("broken_body")
        ),
    )


def validate_dictionary_items(entries: DataFrame) -> DataFrame:
    """Return one validated row per parsed dictionary entry."""
    return _to_validated_rows(
        validate_entries(entries),
        CPE_DICT,
        "active",
        application_key().alias("product_key"),
        record_id=col("entry_id"),
        subject=entry_cpe_name(),
        reasons=array_compact(array("fault")),
        record=serialize_record(entries.columns),
    )


def build_broken_file_rows(df: DataFrame, source_type: str) -> DataFrame:
    """Build quarantine rows for the files that a reader marked as not `intact`."""
    broken_files = df.where(~col("intact"))
    return faults(
        _to_validated_rows(
            broken_files,
            source_type,
            reasons=array(lit(BROKEN_FILE)),
            record=col("broken_body"),
        )
    )


def faults(validated: DataFrame) -> DataFrame:
    """Return the deduplicated invalid rows in the quarantine table's schema."""
    return validated.where("size(reasons) > 0").select(*QUARANTINE.columns).distinct()


def select_valid_revisions(validated: DataFrame) -> DataFrame:
    """Return the CVE items that passed validation."""
    return validated.where("size(reasons) = 0 AND cve_id IS NOT NULL")
