"""Check packages against vulnerable version ranges.

Packages are matched on vendor and product; the other key fields of a range are ignored. The data is heavily
skewed (a kernel has very many packages and very many ranges), so the two are never joined directly: see
`distributed.intervals`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.intervals import count_covering_intervals
from flawmap.distributed.rows import (
    with_columns_evaluated_once,
    lookup_join,
    union_by_name,
)
from flawmap.distributed.scans import min_before, scan, sum_before
from flawmap.functions.text import ascii_lower
from flawmap.functions.versions import version_key
from flawmap.operators.ranges import with_span

RELEASE_KEY = [*PRODUCT_COLUMNS, "package_version"]


def select_checkable_packages(packages: DataFrame, *columns: str) -> DataFrame:
    """Select distinct `columns`, vendor, product and version, and add the version sort key as `position`.

    Packages with a null vendor, product or version are dropped.
    """
    distinct_packages = (
        packages.dropna(subset=RELEASE_KEY).select(*columns, *RELEASE_KEY).distinct()
    )
    return with_columns_evaluated_once(
        distinct_packages, position=version_key("package_version")
    )


def rank_versions(packages: DataFrame) -> DataFrame:
    """Dense-rank each product's versions in ascending order from 1; equivalent version strings share a rank."""
    versions = select_checkable_packages(packages)
    # One marker row per version sorts before its version strings, so the running count of markers is the rank.
    markers = (
        versions.select(*PRODUCT_COLUMNS, "position")
        .distinct()
        .withColumn("marker", lit(1))
    )
    ranked = scan(
        union_by_name(versions, markers),
        PRODUCT_COLUMNS,
        ["position", "package_version"],
        rank=sum_before("marker"),
    )
    return ranked.where("marker IS NULL").select(
        *RELEASE_KEY, col("rank").cast("int").alias("version_rank")
    )


def count_matching_ranges(
    packages: DataFrame, ranges: DataFrame, *columns: str
) -> DataFrame:
    """Return the checkable packages with `range_count`, the number of ranges that contain their version."""
    return count_covering_intervals(
        select_checkable_packages(packages, "package_id", *columns),
        PRODUCT_COLUMNS,
        range_count=with_span(ranges),
    )


def _vulnerability_status(count_col: str) -> Column:
    return when(col(count_col) > 0, "vulnerable").otherwise("clear")


def flag_packages(packages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each package's `verdict`: `unmapped`, `no_version`, `vulnerable` or `clear`."""
    is_unmapped = isnull("cpe_vendor") | isnull("cpe_product")
    skip_reason = when(is_unmapped, "unmapped").when(
        isnull("package_version"), "no_version"
    )
    skipped = (
        packages.select("package_id", skip_reason.alias("verdict"))
        .where("verdict IS NOT NULL")
        .distinct()
    )
    checked = count_matching_ranges(packages, ranges).select(
        "package_id", _vulnerability_status("range_count").alias("verdict")
    )
    return union_by_name(checked, skipped)


def find_status_changes(
    packages: DataFrame, old_ranges: DataFrame, new_ranges: DataFrame
) -> DataFrame:
    """Return the packages that are vulnerable under one set of ranges and clear under the other."""
    checkable_packages = select_checkable_packages(packages, "package_id", "repo")
    range_counts = count_covering_intervals(
        checkable_packages,
        PRODUCT_COLUMNS,
        old=with_span(old_ranges),
        new=with_span(new_ranges),
    )
    status_cols = [
        _vulnerability_status(side).alias(f"{side}_verdict") for side in ("old", "new")
    ]
    return range_counts.select("package_id", "repo", *status_cols).where(
        "old_verdict != new_verdict"
    )


def find_upgrade_targets(packages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each vulnerable package's next higher unaffected version and the number of repositories that ship it."""
    range_counts = count_matching_ranges(packages, ranges, "repo")
    safe_versions = (
        range_counts.where("range_count = 0")
        .groupBy(*PRODUCT_COLUMNS, "position")
        .agg(
            struct(
                "position",
                F.min("package_version").alias("version"),
                count_distinct("repo").alias("repos"),
            ).alias("offer")
        )
    )
    vulnerable_packages = range_counts.where("range_count > 0").select(
        *PRODUCT_COLUMNS, "position", "package_id"
    )
    combined = union_by_name(vulnerable_packages, safe_versions)
    with_targets = scan(
        combined,
        PRODUCT_COLUMNS,
        ["position", "package_id"],
        descending=True,
        target=min_before("offer"),
    )
    return with_targets.where("package_id IS NOT NULL").selectExpr(
        "package_id",
        "target.version AS target_version",
        "coalesce(target.repos, 0) AS repo_count",
    )


def find_packages_to_recheck(packages: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the packages whose product appears in the update log, with the product's number of log rows."""
    update_counts = updates.groupBy(*PRODUCT_COLUMNS).agg(
        count("*").alias("update_count")
    )
    affected_packages = lookup_join(
        packages.select("package_id", "repo", *PRODUCT_COLUMNS),
        update_counts,
        PRODUCT_COLUMNS,
        "inner",
    )
    return affected_packages.select("package_id", "repo", "update_count").distinct()


def audit_mappings(
    packages: DataFrame, entries: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each mapped product's `verdict`: `has_cves`, `dictionary_only`, `misspelled` or `unknown`.

    A mapping is misspelled if it matches a known product only after normalizing ASCII case and trimming spaces.
    """
    product_references = union_by_name(
        packages.dropna(subset=PRODUCT_COLUMNS)
        .select(*PRODUCT_COLUMNS, "package_id")
        .distinct(),
        entries.select(*PRODUCT_COLUMNS, lit(True).alias("in_cves")),
        dictionary.select(*PRODUCT_COLUMNS, lit(False).alias("in_cves")),
    )
    normalized_key = struct(
        *(ascii_lower(trim(name)).alias(name) for name in PRODUCT_COLUMNS)
    ).alias("folded")
    products = materialize(
        product_references.groupBy(*PRODUCT_COLUMNS).agg(
            count("package_id").alias("package_count"),
            bool_or("in_cves").alias("in_cves"),
            normalized_key,
        )
    )
    known_keys = (
        products.where("in_cves IS NOT NULL")
        .selectExpr("folded", "true AS alike")
        .distinct()
    )
    mapping_status = (
        when(col("in_cves"), "has_cves")
        .when(~col("in_cves"), "dictionary_only")
        .when(col("alike"), "misspelled")
        .otherwise("unknown")
    )
    mapped_products = lookup_join(
        products.where("package_count > 0"), known_keys, ["folded"]
    )
    return mapped_products.select(
        *PRODUCT_COLUMNS, "package_count", mapping_status.alias("verdict")
    )
