"""Determine the outcome of each fetch attempt and which ETag is safe to send with the next request.

A server responds to a matching ETag with 304 Not Modified. Sending the ETag of a snapshot that was lost, corrupt
or held back would hide that snapshot's changes until the feed changes again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from flawmap.columns import ATTEMPT_KEY_COLUMNS
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.distributed.scans import max_before, scan
from flawmap.functions.feeds import HTTP_NOT_MODIFIED, HTTP_OK
from flawmap.storage.tables import FETCH_OUTCOMES

_FULLY_APPLIED_OUTCOMES = ("updated", "unchanged")


def merge_outcomes(*partial_outcomes: DataFrame) -> DataFrame:
    """Merge partial records into one `fetch_outcomes` row per attempt, regardless of input order.

    Each input has a subset of the table's columns. `outcome` is null while only the attempt's files are known.
    """
    grouped_by_attempt = FETCH_OUTCOMES.pad(union_by_name(*partial_outcomes)).groupBy(
        *ATTEMPT_KEY_COLUMNS
    )
    merged = grouped_by_attempt.agg(
        *(
            F.max(name).alias(name)
            for name in ("cycle_no", "fetched_at", "http_status", "etag", "held")
        ),
        F.min("intact").alias("intact"),
        coalesce(F.sum("num_updates"), lit(0)).alias("num_updates"),
    )
    status = col("http_status")
    outcome = (
        when(status.isNull(), None)
        .when(status == HTTP_NOT_MODIFIED, "not_modified")
        .when(status != HTTP_OK, "bad_status")
        .when(isnull("intact"), "no_files")
        .when(~col("intact"), "broken")
        .when(col("held"), "held")
        .when(col("num_updates") > 0, "updated")
        .otherwise("unchanged")
    )
    return merged.withColumn("outcome", outcome).select(*FETCH_OUTCOMES.columns)


def _applied_etag() -> Column:
    return when(
        col("outcome").isin(*_FULLY_APPLIED_OUTCOMES) & isnotnull("etag"),
        struct("fetch_id", "etag"),
    )


def get_last_applied_etags(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the `etag` of the last fully applied snapshot for each `url`, falling back to the imported ETag."""
    etags = union_by_name(
        outcomes.select("url", _applied_etag().alias("applied")),
        ledger.select("url", "imported_etag"),
    )
    return etags.groupBy("url").agg(
        coalesce(F.max("applied")["etag"], F.max("imported_etag")).alias("etag")
    )


def build_outcome_report(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each logged attempt with its outcome, update count and `next_etag`, the ETag safe to send after it."""
    logged_attempts = outcomes.where("outcome IS NOT NULL").withColumn(
        "applied", _applied_etag()
    )
    with_previous_etag = scan(
        logged_attempts, ["url"], ["fetch_id"], earlier=max_before("applied")
    )
    return lookup_join(
        with_previous_etag, ledger.select("url", "imported_etag"), ["url"]
    ).select(
        "fetch_id",
        "url",
        "http_status",
        "outcome",
        "num_updates",
        coalesce("applied.etag", "earlier.etag", "imported_etag").alias("next_etag"),
    )
