"""Queries that return estimates: sketch-based aggregates over the delivery history, and model predictions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from flawmap.distributed.checkpoints import materialize
from flawmap.models.aliases import discover_aliases
from flawmap.models.anomalies import assess_snapshots
from flawmap.models.forecast import forecast_revisions
from flawmap.models.products import suggest_cve_products, suggest_package_products
from flawmap.models.severity import predict_severity
from flawmap.models.summary_ranges import extract_ranges
from flawmap.operators import sketches
from flawmap.operators.items import (
    get_latest_items,
    explode_usable_matches,
    with_products,
)
from flawmap.queries.workspace import read_accepted_items, read_archived_revisions
from flawmap.sources.archive import (
    read_cve_items,
    read_for_parsing,
    read_stored_cves,
    read_table,
)

# By default, the models train on data before these cutoffs and predict on the rest.
CVE_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
PACKAGE_CUTOFF = datetime(2025, 1, 15, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2024, 12, 27, tzinfo=UTC)


def approx_vendor_cve_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct CVEs delivered per vendor, by month and overall."""
    return sketches.estimate_vendor_cves(
        explode_usable_matches(read_cve_items(spark, folder))
    )


def approx_delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-feed quantiles of the lag between modification and arrival of accepted changes."""
    return sketches.estimate_delivery_lag_quantiles(
        read_accepted_items(spark, folder, "url", "fetched_at")
    )


def approx_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that account for at least 0.5% of all delivered usable matches."""
    return sketches.find_frequent_products(read_cve_items(spark, folder))


def _read_cves_with_summary(
    spark: SparkSession, folder: str, *columns: Column | str
) -> DataFrame:
    """Read the latest item of each CVE, dropping CVEs whose latest item has no summary."""
    latest_items = get_latest_items(
        read_archived_revisions(spark, folder), "published", "summary", *columns
    )
    return latest_items.where("summary IS NOT NULL")


def _read_cves_with_products(
    spark: SparkSession, folder: str, *columns: Column
) -> DataFrame:
    cves = with_products(
        _read_cves_with_summary(spark, folder, "assigner", "or_matches", *columns)
    )
    return materialize(cves.withColumnRenamed("matches", "products").drop("cpe_pairs"))


def _split_at_cutoff(
    rows: DataFrame, timestamp_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return rows.where(col(timestamp_column) < cutoff), rows.where(
        col(timestamp_column) >= cutoff
    )


def cve_product_suggestion(
    spark: SparkSession, folder: str, cutoff: datetime = CVE_CUTOFF
) -> DataFrame:
    """Predict the affected product of each CVE published at or after `cutoff`, training on earlier CVEs."""
    return suggest_cve_products(
        *_split_at_cutoff(_read_cves_with_products(spark, folder), "published", cutoff)
    )


def cve_severity_model(
    spark: SparkSession, folder: str, cutoff: datetime = CVE_CUTOFF
) -> DataFrame:
    """Predict the severity of each CVE published at or after `cutoff`, training on earlier CVEs."""
    cves = materialize(_read_cves_with_summary(spark, folder, "severity"))
    return predict_severity(*_split_at_cutoff(cves, "published", cutoff))


def package_cpe_linker(
    spark: SparkSession, folder: str, cutoff: datetime = PACKAGE_CUTOFF
) -> DataFrame:
    """Predict the product of each package listed at or after `cutoff`, training on earlier mappings."""
    suggestions = suggest_package_products(
        *_split_at_cutoff(
            read_table(spark, folder, "package_versions"), "listed_at", cutoff
        )
    )
    return suggestions.withColumnsRenamed(
        {"cpe_vendor": "suggested_vendor", "cpe_product": "suggested_product"}
    )


def cve_revision_forecast(
    spark: SparkSession, folder: str, as_of: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Estimate the probability that each stored CVE is revised soon after `as_of`."""
    return forecast_revisions(
        read_stored_cves(spark, folder), read_archived_revisions(spark, folder), as_of
    )


def summary_range_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract provisional version ranges from the summaries of CVEs that have no configuration yet.

    Each range includes a product predicted from the analysed CVEs, and the confidence of that prediction.
    """
    cves = _read_cves_with_products(
        spark, folder, (size("nodes.node_operator") == 0).alias("pending")
    )
    suggestions = suggest_cve_products(cves, cves.where("pending"))
    return extract_ranges(cves.where("pending")).join(suggestions, "cve_id")


def product_alias_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find product names that are likely aliases of a more established name, although no deprecation links them."""
    entries = read_for_parsing(spark, folder, "cpe_dict_items")
    packages = read_table(spark, folder, "package_versions")
    return discover_aliases(entries, read_stored_cves(spark, folder), packages)


def feed_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score every unpacked snapshot for anomalies and decide whether to admit or hold it."""
    return assess_snapshots(
        read_cve_items(spark, folder),
        read_for_parsing(spark, folder, "cpe_dict_items"),
        read_table(spark, folder, "fetch_log"),
        read_stored_cves(spark, folder),
    )


def pending_snapshot_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to admit each pending snapshot, using all earlier snapshots as the baseline."""
    pending_items, pending_entries = (
        read_for_parsing(spark, folder, name)
        for name in ("pending_cve_items", "pending_dict_items")
    )
    assessment = assess_snapshots(
        read_cve_items(spark, folder).union(pending_items),
        read_for_parsing(spark, folder, "cpe_dict_items").union(pending_entries),
        read_table(spark, folder, "fetch_log"),
        read_stored_cves(spark, folder),
    )
    pending_fetch_ids = (
        pending_items.select("fetch_id")
        .union(pending_entries.select("fetch_id"))
        .distinct()
    )
    return assessment.join(pending_fetch_ids, "fetch_id", "left_semi").select(
        *assessment.columns
    )
