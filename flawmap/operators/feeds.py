"""Feed-level operations: selection, processing order, freshness and download monitoring."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from flawmap.columns import REVISION_KEY_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.distributed.scans import count_before, max_before, scan
from flawmap.functions import feeds
from flawmap.functions.arrays import length
from flawmap.functions.feeds import PLAIN_NAMES, FeedNames
from flawmap.functions.times import seconds_between


def select_feeds(
    df: DataFrame,
    as_of_year: int | Column,
    tiers: Iterable[str] = (),
    names: FeedNames = PLAIN_NAMES,
) -> DataFrame:
    """Keep the rows whose `url` is a configured feed in the given tiers, and add the feed's metadata columns."""
    tier = col("tier")
    selected = df.withColumn("tier", names.tier(as_of_year)).where(
        tier.isin(feeds.resolve_tiers(tiers))
    )
    return selected.withColumns(
        {
            "source_type": feeds.source_type(),
            "period_s": feeds.period_seconds(tier),
            "feed_rank": names.rank(tier),
        }
    )


def assign_processing_order(
    items: DataFrame, as_of_year: int, names: FeedNames = PLAIN_NAMES
) -> DataFrame:
    """Number the items of all CVE feeds from 1 in processing order: by cycle, feed and position in the feed."""
    cve_items = select_feeds(items, as_of_year, [feeds.SLOW, feeds.FAST], names)
    distinct_items = cve_items.select(
        "item_id", "cve_id", "cycle_no", "feed_rank"
    ).distinct()
    numbered_items = scan(
        distinct_items,
        [],
        ["cycle_no", "feed_rank", "item_id"],
        arrival_no=count_before(),
    )
    return numbered_items.withColumn("arrival_no", col("arrival_no") + 1)


def filter_changed_snapshots(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the snapshots to process, skipping those whose ETag equals the feed's last known ETag."""
    snapshots = attempts.where(col("http_status") == feeds.HTTP_OK)
    snapshots = snapshots.select("fetch_id", "url", "fetched_at", "etag").distinct()
    etag_struct = when(isnotnull("etag"), struct("fetch_id", "etag"))
    with_previous_etag = scan(
        snapshots, ["url"], ["fetch_id"], earlier=max_before(etag_struct)
    )
    return (
        lookup_join(
            with_previous_etag, ledger.selectExpr("url", "etag AS stored_etag"), ["url"]
        )
        .selectExpr(
            "fetch_id",
            "url",
            "fetched_at",
            "etag",
            "coalesce(earlier.etag, stored_etag) AS known_etag",
        )
        .where("coalesce(etag != known_etag, true)")
    )


def compute_freshness(
    urls: DataFrame, ledger: DataFrame, as_of: datetime, names: FeedNames = PLAIN_NAMES
) -> DataFrame:
    """Compute each configured feed's age, time until the next check and `due` flag. A feed never checked is due."""
    known_urls = union_by_name(urls.select("url"), ledger.select("url")).distinct()
    configured_feeds = select_feeds(known_urls, as_of.astimezone(UTC).year, names=names)
    return (
        configured_feeds.join(
            ledger.select("url", "etag", "last_update"), "url", "left"
        )
        .withColumn("age_s", seconds_between("last_update", lit(as_of)))
        .withColumn("remaining_s", greatest(col("period_s") - col("age_s"), lit(0.0)))
        .selectExpr("url", "etag", "age_s", "remaining_s", "remaining_s = 0 AS due")
    )


def merge_ledger(
    ledger: DataFrame, attempts: DataFrame, *update_counts: DataFrame
) -> DataFrame:
    """Upsert fetch attempts, and the `(url, num_updates)` counts of the attempted feeds, into the ledger.

    Every attempt advances `last_update`, but only a snapshot with an ETag updates `etag`. The ledger stores the
    fetch id behind each value, so duplicate and late-arriving attempts do not overwrite them.
    """
    attempt_rows = attempts.select(
        "url",
        feeds.snapshot_etag().alias("etag"),
        col("fetched_at").alias("last_update"),
        feeds.source_type().alias("source_type"),
        col("fetch_id").alias("last_fetch_id"),
        col("fetch_id").alias("etag_fetch_id"),
        lit(0).alias("num_updates"),
    )
    merged = (
        union_by_name(ledger, attempt_rows, *update_counts)
        .groupBy("url")
        .agg(
            F.max(when(isnotnull("etag"), struct("etag_fetch_id", "etag"))).alias(
                "tagged"
            ),
            F.max(struct("last_fetch_id", "source_type", "last_update")).alias(
                "latest"
            ),
            F.max("imported_etag").alias("imported_etag"),
            F.sum("total_updates").alias("stored"),
            F.sum("num_updates").alias("added"),
        )
    )
    total_updates_sql = "coalesce(stored, 0) + if(latest.last_fetch_id IS NULL, 0, coalesce(added, 0)) AS total_updates"
    known_feeds = merged.where("latest.source_type IS NOT NULL")
    return known_feeds.selectExpr(
        "url", "tagged.*", "latest.*", total_updates_sql, "imported_etag"
    )


def count_updates(
    attempts: DataFrame, accepted_revisions: DataFrame, dictionary_keys: DataFrame
) -> DataFrame:
    """Count the updates from each fetch attempt and flag whether its cycle updated any CVE.

    `accepted_revisions` has one row per accepted revision and `dictionary_keys` one per product key of a snapshot,
    each with its `fetch_id`.
    """
    changes = union_by_name(
        accepted_revisions.select("fetch_id", lit(feeds.CVE_FEED).alias("source_type")),
        dictionary_keys.select("fetch_id", lit(feeds.CPE_DICT).alias("source_type")),
    )
    fetches = attempts.select(
        "fetch_id", "url", "cycle_no", feeds.source_type().alias("source_type")
    ).distinct()
    join_keys = ["fetch_id", "source_type"]
    update_counts = materialize(
        fetches.join(changes.groupBy(*join_keys).count(), join_keys, "left")
    )
    cve_update_cycles = update_counts.where(
        (col("source_type") == feeds.CVE_FEED) & (col("count") > 0)
    )
    return lookup_join(
        update_counts,
        cve_update_cycles.selectExpr("cycle_no", "true AS busy").distinct(),
        ["cycle_no"],
    ).selectExpr(
        "fetch_id",
        "url",
        "cycle_no",
        "coalesce(count, 0) AS num_updates",
        "count IS NOT NULL AS updated",
        "busy IS NOT NULL AS had_cve_updates",
    )


def find_outages(attempts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed attempts for a feed, with its recovery time, if any."""
    is_failed = ~feeds.is_successful_fetch()
    distinct_attempts = attempts.select(
        "fetch_id", "url", "fetched_at", "http_status"
    ).distinct()
    # Gaps and islands: consecutive failures and the success that ends them share the same previous success.
    runs = scan(
        distinct_attempts,
        ["url"],
        ["fetch_id"],
        last_success=max_before(when(~is_failed, col("fetch_id"))),
    )
    run_stats = runs.groupBy("url", "last_success").agg(
        F.min("fetch_id").alias("first_fetch_id"),
        min_by("fetched_at", "fetch_id").alias("started_at"),
        count_if(is_failed).alias("failure_count"),
        max_by("http_status", when(is_failed, col("fetch_id"))).alias("last_status"),
        F.max(when(~is_failed, col("fetched_at"))).alias("recovered_at"),
    )
    return run_stats.where("failure_count > 0").select(
        "first_fetch_id",
        "url",
        "started_at",
        "failure_count",
        "last_status",
        "recovered_at",
    )


def summarise_file_integrity(
    parsed_documents: DataFrame, source_type: str
) -> DataFrame:
    """Count the files, the corrupt files and the records in intact files for each snapshot."""
    files = parsed_documents.select(
        "fetch_id", "file_id", "intact", length("records").alias("record_count")
    ).distinct()
    is_corrupt = ~col("intact")
    return files.groupBy(lit(source_type).alias("source_type"), "fetch_id").agg(
        count("*").alias("file_count"),
        count_if(is_corrupt).alias("broken_count"),
        F.min(when(is_corrupt, col("file_id"))).alias("first_broken_id"),
        F.sum("record_count").alias("record_count"),
    )


def find_fast_feed_gaps(
    valid_items: DataFrame,
    since: datetime,
    as_of_year: int,
    names: FeedNames = PLAIN_NAMES,
) -> DataFrame:
    """Find yearly-feed revisions from `since` onwards that the modified feed `missed` or delivered `late`."""

    def first_seen_at(tier: str) -> Column:
        return F.min(when(col("tier") == tier, col("fetched_at"))).alias(
            f"first_{tier}_at"
        )

    recent_items = valid_items.where(col("last_modified") >= since).withColumn(
        "tier", names.tier(as_of_year)
    )
    return (
        recent_items.groupBy(*REVISION_KEY_COLUMNS)
        .agg(first_seen_at(feeds.SLOW), first_seen_at(feeds.FAST))
        .where(
            "first_slow_at IS NOT NULL AND coalesce(first_fast_at > first_slow_at, true)"
        )
        .withColumn(
            "gap_kind", when(isnull("first_fast_at"), "missed").otherwise("late")
        )
    )
