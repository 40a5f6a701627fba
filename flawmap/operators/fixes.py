"""Time-to-fix analysis: how long repositories take to ship a release that a CVE no longer affects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.intervals import into_blocks
from flawmap.distributed.rows import lookup_join, spread, union_by_name
from flawmap.distributed.scans import min_before, scan
from flawmap.functions.versions import range_bounds_above
from flawmap.operators.packages import select_checkable_packages
from flawmap.operators.ranges import with_span

_REPO_PRODUCT_KEY = ["repo", *PRODUCT_COLUMNS]
_EXPOSURE_KEY = [*_REPO_PRODUCT_KEY, "exposed_at", "highest"]
_BLOCK_KEY = [*PRODUCT_COLUMNS, "block"]


def build_fix_timeline(packages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `exposed_at` and the first fix, if any, for each repository, product and CVE with an affected package.

    A fix is a package listed after the first affected package, with a version higher than every affected version.
    """
    listings = materialize(
        select_checkable_packages(packages, "package_id", "repo", "listed_at")
    )
    exposures = materialize(_find_exposures(listings, entries))
    return lookup_join(
        exposures,
        _find_first_fixes(listings, exposures.select(*_EXPOSURE_KEY).distinct()),
        _EXPOSURE_KEY,
    ).selectExpr(
        *_REPO_PRODUCT_KEY,
        "cve_id",
        "exposed_at",
        "fix.listed_at AS fixed_at",
        "fix.package_version AS fixed_version",
        "(unix_micros(fix.listed_at) - unix_micros(exposed_at)) DIV 1000000 AS lag_s",
    )


def _find_exposures(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the earliest listing time and `highest` version of the affected packages per repository, product and CVE."""
    versions = listings.groupBy(*_REPO_PRODUCT_KEY, "position").agg(
        F.min("listed_at").alias("exposed_at")
    )
    spans = with_span(entries.where("end_version IS NOT NULL")).select(
        *PRODUCT_COLUMNS, "opens", "closes", "cve_id"
    )
    version_blocks, cve_blocks = into_blocks(versions, spans, PRODUCT_COLUMNS)
    exposure_aggs = [
        F.min("exposed_at").alias("exposed_at"),
        F.max("highest").alias("highest"),
    ]
    repo_blocks = (
        version_blocks.withColumnRenamed("position", "highest")
        .groupBy(*_REPO_PRODUCT_KEY, "block")
        .agg(*exposure_aggs)
    )
    affected_blocks = _expand_blocks_by_repo(
        materialize(cve_blocks), materialize(repo_blocks)
    )
    # This aggregation is sort-based, so a leading hash key avoids most string comparisons.
    return (
        affected_blocks.groupBy(
            xxhash64(*_REPO_PRODUCT_KEY, "cve_id").alias("_hash"),
            *_REPO_PRODUCT_KEY,
            "cve_id",
        )
        .agg(*exposure_aggs)
        .drop("_hash")
    )


def _expand_blocks_by_repo(cve_blocks: DataFrame, repo_blocks: DataFrame) -> DataFrame:
    """Join each CVE block to the repositories with a version in it, and repartition by CVE into fixed-size partitions."""
    grouped_by_block = union_by_name(cve_blocks, repo_blocks).groupBy(
        xxhash64(*_BLOCK_KEY)
    )
    row_count = (
        grouped_by_block.agg((count("opens") * count("highest")).alias("rows"))
        .agg(F.sum("rows"))
        .first()[0]
    )
    return spread(
        lookup_join(cve_blocks, repo_blocks, _BLOCK_KEY, "inner"),
        row_count or 0,
        [*PRODUCT_COLUMNS, "cve_id"],
    )


def _find_first_fixes(listings: DataFrame, exposures: DataFrame) -> DataFrame:
    """Return the earliest subsequent listing of a higher version for each exposure.

    Grouping by block enforces the version condition, and a reverse chronological scan enforces the time condition.
    """
    listing_blocks, exposure_blocks = into_blocks(
        listings,
        exposures.withColumns(range_bounds_above("highest")),
        _REPO_PRODUCT_KEY,
    )
    candidate_expr = "struct(listed_at, package_id, package_version) AS offer"
    events = union_by_name(
        listing_blocks.selectExpr(
            *_REPO_PRODUCT_KEY,
            "block",
            "listed_at AS moment",
            "package_id",
            candidate_expr,
        ),
        exposure_blocks.selectExpr(*_EXPOSURE_KEY, "block", "exposed_at AS moment"),
    )
    # Listings have a null `highest`, so in descending order they sort after exposures with the same timestamp.
    order_cols = ["moment", "highest", "package_id"]
    scanned = scan(
        events,
        [*_REPO_PRODUCT_KEY, "block"],
        order_cols,
        descending=True,
        fix=min_before("offer"),
    )
    block_fixes, fix_count = materialize_and_count(
        scanned.where("offer IS NULL AND fix IS NOT NULL").select(*_EXPOSURE_KEY, "fix")
    )
    return (
        spread(block_fixes, fix_count, _EXPOSURE_KEY)
        .groupBy(*_EXPOSURE_KEY)
        .agg(F.min("fix").alias("fix"))
    )
