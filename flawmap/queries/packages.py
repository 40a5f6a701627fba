"""Queries that check repository packages against CVEs."""

from pyspark.sql import DataFrame, SparkSession

from flawmap.functions.feeds import CVE_FEED
from flawmap.operators import exposure, packages
from flawmap.operators.configurations import evaluate_configurations
from flawmap.operators.fixes import build_fix_timeline
from flawmap.operators.history import count_cves_known_at_listing
from flawmap.operators.items import get_latest_items, filter_valid_items, with_products
from flawmap.operators.ranges import select_closed_ranges, explode_entries
from flawmap.operators.revisions import (
    select_accepted_revisions,
    merge_revisions,
    build_update_log,
)
from flawmap.queries.workspace import read_accepted_items, read_archived_revisions
from flawmap.sources.archive import (
    read_documents,
    read_stored_cves,
    read_stored_entries,
    read_table,
)
from flawmap.sources.cve_json import read_feed_items


def _read_packages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "package_versions")


def version_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each product's packaged versions in version order rather than lexicographically."""
    return packages.rank_versions(_read_packages(spark, folder))


def package_vulnerability_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each package as vulnerable or clear, or give the reason it cannot be checked."""
    return packages.flag_packages(
        _read_packages(spark, folder),
        select_closed_ranges(read_stored_entries(spark, folder)),
    )


def package_cve_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of CVEs that affect each package version, and the most recent one."""
    return exposure.count_cves(
        _read_packages(spark, folder), read_stored_entries(spark, folder)
    )


def package_upgrade_targets(spark: SparkSession, folder: str) -> DataFrame:
    """For each vulnerable package, find the lowest newer unaffected version available in any repository."""
    return packages.find_upgrade_targets(
        _read_packages(spark, folder),
        select_closed_ranges(read_stored_entries(spark, folder)),
    )


def repo_exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each repository's share of vulnerable packages and the distinct CVEs that it is exposed to."""
    return exposure.summarise_repos(
        _read_packages(spark, folder), read_stored_entries(spark, folder)
    )


def repo_fix_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each repository first listed a release affected by a CVE, and the time until a fixed release."""
    return build_fix_timeline(
        _read_packages(spark, folder), read_stored_entries(spark, folder)
    )


def packages_to_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packages whose products appear in the accepted items of the feed files."""
    revisions = filter_valid_items(
        read_feed_items(read_documents(spark, folder, CVE_FEED))
    )
    accepted = select_accepted_revisions(
        revisions, read_table(spark, folder, "stored_cves"), "or_matches"
    )
    return packages.find_packages_to_recheck(
        _read_packages(spark, folder), build_update_log(with_products(accepted))
    )


def package_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packages that become vulnerable or stop being vulnerable once the item backlog is merged."""
    stored_cves = read_stored_cves(spark, folder)
    merged_cves = merge_revisions(stored_cves, read_archived_revisions(spark, folder))
    ranges_before, ranges_after = (
        select_closed_ranges(explode_entries(cves))
        for cves in (stored_cves, merged_cves)
    )
    return packages.find_status_changes(
        _read_packages(spark, folder), ranges_before, ranges_after
    )


def package_known_cves_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count the CVEs that reference each package's product, as of its listing time and in the final state."""
    accepted = read_accepted_items(spark, folder, "or_matches", "fetched_at")
    return count_cves_known_at_listing(
        _read_packages(spark, folder), accepted, read_stored_cves(spark, folder)
    )


def package_cpe_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each manual CPE mapping references a known product. An incorrect mapping hides vulnerabilities."""
    dictionary = read_table(spark, folder, "stored_dictionary")
    return packages.audit_mappings(
        _read_packages(spark, folder), read_stored_entries(spark, folder), dictionary
    )


def nested_configuration_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repositories that satisfy each CVE's full configuration, and those missed by OR nodes alone."""
    configurations = get_latest_items(read_archived_revisions(spark, folder), "nodes")
    return evaluate_configurations(configurations, _read_packages(spark, folder))
