"""Determine which feeds exist at a given time and which are due for polling."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, row_number

from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.distributed.scans import max_before, scan
from flawmap.functions.feeds import PLAIN_NAMES, FeedNames
from flawmap.functions.times import seconds_between, utc_year
from flawmap.operators.feeds import select_feeds


def explode_calendar_feeds(
    timestamps: DataFrame,
    feed_names: FeedNames = PLAIN_NAMES,
    tiers: Iterable[str] = (),
) -> DataFrame:
    """Explode each row into one row per feed `url` available in the year of its `clock`, with the feed's labels."""
    year = utc_year("clock")
    return select_feeds(
        timestamps.withColumn("url", explode(feed_names.urls(year))),
        year,
        tiers,
        feed_names,
    )


def build_poll_schedule(
    attempts: DataFrame, ledger: DataFrame, feed_names: FeedNames = PLAIN_NAMES
) -> DataFrame:
    """Return the feeds that were due as of each polling cycle's last attempt, numbered in processing order.

    A feed's last check time comes from its latest attempt in an earlier cycle, falling back to `ledger`.
    """
    cycle_times = attempts.groupBy("cycle_no").agg(F.max("fetched_at").alias("clock"))
    cycle_feeds = explode_calendar_feeds(cycle_times, feed_names).selectExpr(
        "url", "cycle_no", "struct(clock, period_s, feed_rank) AS feed"
    )
    cycle_attempts = attempts.selectExpr(
        "url", "cycle_no", "struct(fetch_id, fetched_at) AS attempt"
    )
    max_exprs = [F.max(name).alias(name) for name in ("feed", "attempt")]
    cycles = (
        union_by_name(cycle_feeds, cycle_attempts)
        .groupBy("url", "cycle_no")
        .agg(*max_exprs)
    )
    with_previous_attempt = scan(
        cycles, ["url"], ["cycle_no"], earlier=max_before("attempt")
    ).where("feed IS NOT NULL")
    due_feeds = (
        lookup_join(with_previous_attempt, ledger.select("url", "last_update"), ["url"])
        .withColumn("last_update", coalesce("earlier.fetched_at", "last_update"))
        .where(
            isnull("last_update")
            | (seconds_between("last_update", "feed.clock") >= col("feed.period_s"))
        )
    )
    poll_no = row_number().over(
        Window.partitionBy("cycle_no").orderBy("feed.feed_rank")
    )
    return due_feeds.select("cycle_no", "url", poll_no.alias("poll_no"), "last_update")
