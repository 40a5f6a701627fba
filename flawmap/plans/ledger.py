"""Update `fetch_outcomes` and the feed ledger with the results of a run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from flawmap.columns import ATTEMPT_KEY_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import lookup_join, null_safe_anti_join
from flawmap.operators.feeds import merge_ledger
from flawmap.operators.outcomes import merge_outcomes
from flawmap.storage.tables import FETCH_OUTCOMES, SOURCES
from flawmap.storage.warehouse import Transaction

_LOG = logging.getLogger(__name__)
_MAX_LOG_LINES = 200


def record_outcomes(txn: Transaction, *partial_outcomes: DataFrame) -> None:
    """Merge a run's attempts, file statuses and change counts into `fetch_outcomes` and the feed ledger.

    Files and their attempt may arrive in different runs, in either order. A feed is added to the ledger on its first
    attempt, and its change count is then backfilled from all of its files that arrived earlier.
    """
    incoming = materialize(merge_outcomes(*partial_outcomes))
    ledger = txn.before.read(SOURCES)
    attempts = incoming.where("http_status IS NOT NULL")
    changed = incoming
    update_counts = [incoming.select("url", "num_updates")]
    if txn.before.has(FETCH_OUTCOMES):
        stored = txn.before.read_around(FETCH_OUTCOMES, incoming)
        # Clear the stored `held` flag of resubmitted files so that only this run determines it.
        previous = stored.join(
            incoming.select(
                *ATTEMPT_KEY_COLUMNS, isnotnull("intact").alias("has_files")
            ),
            ATTEMPT_KEY_COLUMNS,
        )
        previous = previous.withColumn("held", when(~col("has_files"), col("held")))
        changed = materialize(
            null_safe_anti_join(
                merge_outcomes(previous, incoming), stored, stored.columns
            )
        )
        if changed.isEmpty():
            return
        new_feeds = attempts.select("url").subtract(
            ledger.where("last_fetch_id IS NOT NULL").select("url")
        )
        if not new_feeds.isEmpty():
            pending_outcomes = lookup_join(
                txn.before.read(FETCH_OUTCOMES), new_feeds, ["url"], "left_semi"
            )
            update_counts.append(pending_outcomes.select("url", "num_updates"))
    txn.upsert(FETCH_OUTCOMES, changed)
    txn.replace(SOURCES, merge_ledger(ledger, attempts, *update_counts))
    if _LOG.isEnabledFor(logging.INFO):
        _log_outcomes(changed)


def _log_outcomes(outcomes: DataFrame) -> None:
    summary = outcomes.groupBy("url", "outcome").agg(count("*"), F.sum("num_updates"))
    for url, outcome, attempt_count, change_count in summary.orderBy(
        "url", "outcome"
    ).take(_MAX_LOG_LINES):
        _LOG.info(
            "%s: %d attempts %s, %d changes",
            url,
            attempt_count,
            outcome or "not logged yet",
            change_count,
        )
