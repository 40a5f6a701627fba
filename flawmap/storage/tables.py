"""Warehouse table definitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flawmap.columns import (
    ATTEMPT_KEY_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_KEY_COLUMNS,
    RANGE_BOUND_COLUMNS,
    RANGE_FLAG_COLUMNS,
)


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema (column name to type) and optional primary key.

    The table is range-partitioned on the `sorted_by` columns.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return _to_ddl(self.columns)

    def pad(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from `df` as typed nulls."""
        existing_columns = set(df.columns)
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
            if name not in existing_columns
        ]
        return df.selectExpr("*", *null_exprs)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


_PRODUCT_KEY_COLUMNS = dict.fromkeys(PRODUCT_KEY_COLUMNS, "string")
_ENTRY_COLUMNS = (
    _PRODUCT_KEY_COLUMNS
    | dict.fromkeys(RANGE_BOUND_COLUMNS, "string")
    | dict.fromkeys(RANGE_FLAG_COLUMNS, "boolean")
)

# Lineage of a revision. Items read from files have no item_id; pre-parsed items have no file_id or item_pos.
_LINEAGE_COLUMNS = {
    "url": "string",
    "arrival": "struct<fetch_id bigint, file_id bigint, item_pos int, item_id bigint>",
}

# The latest revision of each CVE. Both arrays are null if there are no match entries; imported rows have no lineage.
# CVE ids start with the year, so recent CVEs, which are revised most often, cluster in a few partitions.
CVES = Table(
    "cves",
    {
        "cve_id": "string",
        "published": "timestamp",
        "last_modified": "timestamp",
        "matches": f"array<struct<{_to_ddl(_ENTRY_COLUMNS)}>>",
        "cpe_pairs": "array<string>",
        **_LINEAGE_COLUMNS,
    },
    key=("cve_id",),
    sorted_by=("cve_id",),
)

# One row per product per accepted revision. Tells downstream consumers which products to recheck.
CPE_UPDATES = Table(
    "cpe_updates",
    {
        "cpe_vendor": "string",
        "cpe_product": "string",
        "cpe_pair": "string",
        "cve_id": "string",
        **_LINEAGE_COLUMNS,
    },
    sorted_by=("arrival.fetch_id", "cve_id"),
)

# The pruned vulnerable version ranges for each product key. A hot product's ranges span many partitions.
VULNERABLE_CPES = Table(
    "vulnerable_cpes",
    _ENTRY_COLUMNS,
    sorted_by=(*PRODUCT_COLUMNS, *RANGE_BOUND_COLUMNS),
)

# Every bounded range in `cves`, pruned or not, with the number of match entries that reference it.
RANGE_COUNTS = Table(
    "range_counts",
    _ENTRY_COLUMNS | {"entry_count": "bigint"},
    sorted_by=VULNERABLE_CPES.sorted_by,
)

# The rows added to or removed from vulnerable_cpes by the latest refresh.
RANGE_CHANGES = Table(
    "vulnerable_cpe_changes", _ENTRY_COLUMNS | {"change_kind": "string"}
)

# The application product keys from the latest complete dictionary snapshot.
CPE_DICTIONARY = Table("cpe_dictionary", _PRODUCT_KEY_COLUMNS)

# Fetch state per feed. The two fetch ids identify the attempts that set last_update and etag. `etag` is the last
# ETag seen and may not be safe to send; `imported_etag` is the feed's ETag from before its first attempt here.
SOURCES = Table(
    "vulnerability_sources",
    {
        "url": "string",
        "etag": "string",
        "last_update": "timestamp",
        "total_updates": "bigint",
        "source_type": "string",
        "last_fetch_id": "bigint",
        "etag_fetch_id": "bigint",
        "imported_etag": "string",
    },
)

# The outcome of each fetch attempt. `intact` is null if it has no files; the status is null until it is logged.
FETCH_OUTCOMES = Table(
    "fetch_outcomes",
    {
        "fetch_id": "bigint",
        "url": "string",
        "cycle_no": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "etag": "string",
        "intact": "boolean",
        "held": "boolean",
        "num_updates": "bigint",
        "outcome": "string",
    },
    key=tuple(ATTEMPT_KEY_COLUMNS),
    sorted_by=("fetch_id",),
)

# Anomaly check results per snapshot, written by updates that hold back suspicious snapshots.
SNAPSHOT_VERDICTS = Table(
    "snapshot_verdicts",
    {
        "source_type": "string",
        "fetch_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "record_count": "bigint",
        "size": "bigint",
        "faulty_share": "double",
        "withdrawn_share": "double",
        "usual_size": "bigint",
        "anomaly_score": "double",
        "verdict": "string",
        "reasons": "string",
    },
    sorted_by=("fetch_id",),
)

# Corrupt files and invalid records, stored in full. `subject` is the CVE id or CPE name, if available.
QUARANTINE = Table(
    "quarantine",
    {
        "source_type": "string",
        "fetch_id": "bigint",
        "cycle_no": "bigint",
        "url": "string",
        "file_id": "bigint",
        "record_pos": "int",
        "record_id": "bigint",
        "subject": "string",
        "reasons": "array<string>",
        "record": "string",
    },
    sorted_by=("fetch_id", "file_id", "record_id"),
)

# The validation failures that aborted the latest strict update.
STRICT_FAULTS = Table("strict_faults", QUARANTINE.columns)

# Every processed file, tracked so that no file is applied twice.
APPLIED_FILES = Table(
    "applied_files",
    {
        "source_type": "string",
        "file_id": "bigint",
        "fetch_id": "bigint",
        "cycle_no": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "intact": "boolean",
        "record_count": "bigint",
    },
    key=("source_type", "file_id", *ATTEMPT_KEY_COLUMNS),
    sorted_by=("fetch_id",),
)

# Change log of accepted revisions, with or without match entries. A null previous_last_modified marks an insert.
CVE_CHANGES = Table(
    "cve_changes",
    {
        "cve_id": "string",
        "last_modified": "timestamp",
        "previous_last_modified": "timestamp",
        "match_count": "int",
        "pair_count": "int",
        "cycle_no": "bigint",
        **_LINEAGE_COLUMNS,
    },
    sorted_by=CPE_UPDATES.sorted_by,
)

# Retracted snapshots. Their records are rejected by all later updates.
RETRACTED_SNAPSHOTS = Table("retracted_snapshots", {"fetch_id": "bigint"})

# Every CVE whose row came from a retracted snapshot, and whether it was `restored` or `removed`.
CVE_RETRACTIONS = Table(
    "cve_retractions",
    {
        "cve_id": "string",
        "retracted_fetch_id": "bigint",
        "outcome": "string",
        "restored_fetch_id": "bigint",
        "last_modified": "timestamp",
        "match_count": "int",
        "cpe_pairs": "array<string>",
    },
    sorted_by=("retracted_fetch_id", "cve_id"),
)

# SCD Type 2 history: every version of each CVE with its validity period.
CVE_HISTORY = Table(
    "cve_history",
    {
        "cve_id": "string",
        "revision_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "item_id": "bigint",
        "match_count": "int",
        "matches": CVES.columns["matches"],
    },
)

# One full item, serialized as JSON, for every revision ever received.
REVISION_ARCHIVE = Table(
    "revision_archive",
    {
        "cve_id": "string",
        "last_modified": "timestamp",
        "record": "string",
        **_LINEAGE_COLUMNS,
    },
    key=("cve_id", "last_modified"),
    sorted_by=("last_modified", "cve_id"),
)

# The distinct revisions that reference each product, and their daily counts.
PRODUCT_REVISIONS = Table(
    "product_revisions",
    {
        "cpe_vendor": "string",
        "cpe_product": "string",
        "activity_date": "date",
        "cve_id": "string",
        "last_modified": "timestamp",
    },
    sorted_by=("activity_date", *PRODUCT_COLUMNS),
)
PRODUCT_ACTIVITY = Table(
    "product_activity",
    {
        "cpe_vendor": "string",
        "cpe_product": "string",
        "activity_date": "date",
        "revision_count": "bigint",
        "cve_count": "bigint",
    },
    key=("cpe_vendor", "cpe_product", "activity_date"),
    sorted_by=PRODUCT_REVISIONS.sorted_by,
)

# One row per package that was vulnerable when it was listed.
PACKAGE_ALERTS = Table(
    "package_alerts",
    {
        "package_id": "bigint",
        "repo": "string",
        "package_name": "string",
        "package_version": "string",
        "listed_at": "timestamp",
        "range_count": "bigint",
    },
    key=("package_id",),
    sorted_by=("package_id",),
)

_MAPPED_PACKAGE_COLUMNS = {
    "package_id": "bigint",
    "repo": "string",
    **dict.fromkeys(PRODUCT_COLUMNS, "string"),
}

# The packages tracked for exposure, each with its version sort key. CVE changes look them up by product.
WATCHED_PACKAGES = Table(
    "watched_packages",
    _MAPPED_PACKAGE_COLUMNS | {"position": "string", "watched_from": "timestamp"},
    key=("package_id",),
    sorted_by=(*PRODUCT_COLUMNS, "package_id"),
)

# One row per continuous interval in which a package was vulnerable. `cleared_at` is null for open intervals.
PACKAGE_EXPOSURE = Table(
    "package_exposure",
    _MAPPED_PACKAGE_COLUMNS
    | {"raised_at": "timestamp", "cleared_at": "timestamp", "cause": "string"},
    sorted_by=WATCHED_PACKAGES.sorted_by,
)

# The fetch attempts already counted in `source_health`.
COUNTED_ATTEMPTS = Table(
    "counted_attempts",
    {"fetch_id": "bigint", "url": "string", "fetched_at": "timestamp"},
    key=tuple(ATTEMPT_KEY_COLUMNS),
    sorted_by=("fetch_id",),
)

# Download health metrics per feed. The three fetch ids identify the attempts that set the ETag and the timestamps.
SOURCE_HEALTH = Table(
    "source_health",
    {
        "url": "string",
        "etag": "string",
        "last_update": "timestamp",
        "last_success_at": "timestamp",
        "attempt_count": "bigint",
        "failure_count": "bigint",
        "etag_fetch_id": "bigint",
        "last_fetch_id": "bigint",
        "success_fetch_id": "bigint",
    },
    key=("url",),
    sorted_by=("url",),
)

TABLES = {
    table.name: table
    for table in (
        CVES,
        CPE_UPDATES,
        VULNERABLE_CPES,
        RANGE_COUNTS,
        RANGE_CHANGES,
        CPE_DICTIONARY,
        SOURCES,
        FETCH_OUTCOMES,
        SNAPSHOT_VERDICTS,
        QUARANTINE,
        STRICT_FAULTS,
        APPLIED_FILES,
        CVE_CHANGES,
        RETRACTED_SNAPSHOTS,
        CVE_RETRACTIONS,
        CVE_HISTORY,
        REVISION_ARCHIVE,
        PRODUCT_REVISIONS,
        PRODUCT_ACTIVITY,
        PACKAGE_ALERTS,
        WATCHED_PACKAGES,
        PACKAGE_EXPOSURE,
        COUNTED_ATTEMPTS,
        SOURCE_HEALTH,
    )
}
