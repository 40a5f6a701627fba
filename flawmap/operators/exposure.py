"""Matching CVEs to the packages and repositories they affect.

Package versions are joined to CVE ranges on the blocks from `distributed.intervals`, with one side pre-aggregated
per block. Sets of repositories are encoded as bitmasks: each repository is one `bit` of one 64-bit `word`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, count, expr, greatest, struct

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.intervals import into_blocks
from flawmap.distributed.rows import lookup_join
from flawmap.distributed.scans import count_before, scan
from flawmap.operators.packages import RELEASE_KEY, select_checkable_packages
from flawmap.operators.ranges import with_span

# The sign bit of every word is reserved to represent a repository without packages.
_REPOS_PER_WORD = 63


def _build_cve_spans(entries: DataFrame, *columns: str) -> DataFrame:
    return with_span(entries.where("end_version IS NOT NULL")).select(
        *PRODUCT_COLUMNS, "opens", "closes", *columns
    )


def _trim_overlaps_per_cve(spans: DataFrame) -> DataFrame:
    """Trim each span so that it does not overlap earlier spans of the same CVE and product.

    A window partition holds at most the spans of a single CVE record.
    """
    cve_window = Window.partitionBy("cve_id", *PRODUCT_COLUMNS).orderBy(
        "opens", "closes"
    )
    max_previous_end = F.max("closes").over(
        cve_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("opens", greatest("opens", max_previous_end))


def count_cves(packages: DataFrame, entries: DataFrame) -> DataFrame:
    """For each checkable package, count the CVEs that affect its version and find the most recently published one."""
    spans = _trim_overlaps_per_cve(_build_cve_spans(entries, "published", "cve_id"))
    release_blocks, cve_blocks = into_blocks(
        select_checkable_packages(packages), spans, PRODUCT_COLUMNS
    )
    block_stats = cve_blocks.groupBy(*PRODUCT_COLUMNS, "block").agg(
        count("*").alias("cves"), F.max(struct("published", "cve_id")).alias("newest")
    )
    release_stats = (
        lookup_join(release_blocks, block_stats, [*PRODUCT_COLUMNS, "block"], "inner")
        .groupBy(*RELEASE_KEY)
        .agg(F.sum("cves").alias("cves"), F.max("newest").alias("newest"))
    )
    checkable_packages = (
        packages.dropna(subset=RELEASE_KEY)
        .select("package_id", *RELEASE_KEY)
        .distinct()
    )
    return lookup_join(checkable_packages, release_stats, RELEASE_KEY).selectExpr(
        "package_id", "coalesce(cves, 0) AS cve_count", "newest.cve_id AS newest_cve_id"
    )


def assign_repo_bits(packages: DataFrame) -> DataFrame:
    """Assign each repository a bitmask position, given as `word` and `bit`."""
    indexed_repos = scan(
        packages.select("repo").distinct(), [], ["repo"], number=count_before()
    )
    return indexed_repos.selectExpr(
        "repo",
        f"number DIV {_REPOS_PER_WORD} AS word",
        f"CAST(number % {_REPOS_PER_WORD} AS int) AS bit",
    )


def build_repo_masks(packages: DataFrame, repo_bits: DataFrame) -> DataFrame:
    """Return one point per release and bitmask word, with the `mask` of the repositories that ship the release."""
    repo_releases = lookup_join(
        packages.dropna(subset=RELEASE_KEY).select("repo", *RELEASE_KEY),
        repo_bits,
        ["repo"],
        "inner",
    )
    release_masks = repo_releases.groupBy(*RELEASE_KEY, "word").agg(
        expr("bit_or(shiftleft(1L, bit)) AS mask")
    )
    return select_checkable_packages(release_masks, "word", "mask")


def find_affected_repos(release_blocks: DataFrame, span_blocks: DataFrame) -> DataFrame:
    """Join each span block to the `word` and `mask` of the repositories that have a release in that block."""
    block_masks = release_blocks.groupBy(*PRODUCT_COLUMNS, "block", "word").agg(
        bit_or("mask").alias("mask")
    )
    return lookup_join(span_blocks, block_masks, [*PRODUCT_COLUMNS, "block"], "inner")


def summarise_repos(packages: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the total, checked and vulnerable packages per repository, and the distinct CVEs that affect them."""
    repo_bits = assign_repo_bits(packages)
    release_blocks, cve_blocks = into_blocks(
        build_repo_masks(packages, repo_bits),
        _build_cve_spans(entries, "cve_id"),
        PRODUCT_COLUMNS,
    )

    cve_masks = (
        find_affected_repos(release_blocks, cve_blocks)
        .groupBy("cve_id", "word")
        .agg(bit_or("mask").alias("mask"))
    )
    cve_counts = (
        cve_masks.selectExpr(
            "word", "mask", f"explode(sequence(0, {_REPOS_PER_WORD - 1})) AS bit"
        )
        .groupBy("word", "bit")
        .agg(F.sum(bit_get("mask", "bit")).alias("cves"))
    )

    affected_blocks = cve_blocks.select(*PRODUCT_COLUMNS, "block").distinct()
    affected_releases = lookup_join(
        release_blocks, affected_blocks, [*PRODUCT_COLUMNS, "block"], "left_semi"
    )
    distinct_packages = packages.select("package_id", "repo", *RELEASE_KEY).distinct()
    package_counts = (
        lookup_join(
            distinct_packages,
            affected_releases.selectExpr(*RELEASE_KEY, "true AS vulnerable").distinct(),
            RELEASE_KEY,
        )
        .groupBy("repo")
        .agg(
            count("*").alias("package_count"),
            expr(f"count({', '.join(RELEASE_KEY)}) AS checked_count"),
            count("vulnerable").alias("vulnerable_count"),
        )
    )
    return (
        package_counts.join(repo_bits, "repo")
        .join(cve_counts, ["word", "bit"], "left")
        .selectExpr(
            *package_counts.columns,
            "try_divide(vulnerable_count, checked_count) AS vulnerable_share",
            "coalesce(cves, 0) AS cve_count",
        )
    )
