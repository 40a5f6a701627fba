"""Main entry point: ingest new deliveries from a landing zone, once or continuously."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from flawmap.functions.feeds import CPE_DICT, CVE_FEED, TIERS, resolve_tiers
from flawmap.operators.feeds import select_feeds
from flawmap.plans.options import DEFAULT_OPTIONS, UpdateOptions
from flawmap.plans.update import FaultyCycleError, apply_update, find_first_fault
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import STRICT_FAULTS
from flawmap.storage.warehouse import Warehouse
from flawmap.streaming.batches import start_stream

DELIVERIES_PER_BATCH = 100


def start_updater(
    warehouse: Warehouse,
    landing: LandingZone,
    tiers: Sequence[str] = (),
    interval: str | None = None,
    options: UpdateOptions = DEFAULT_OPTIONS,
    as_of_year: int | None = None,
    follow_log: bool = True,
    max_deliveries: int = DELIVERIES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that applies newly landed files and fetch attempts, running one update per micro-batch.

    `tiers` (`slow`, `fast`, `dict`) can be combined; passing all or none disables feed filtering. `as_of_year` is
    the last yearly feed to include (default: the current year). Disable `follow_log` if the downloader writes no
    fetch log. Replaying a micro-batch is idempotent, because updates skip files that were already applied.

    The stream contains only delivery names, so a snapshot is never split across micro-batches. A continuous run
    processes up to `max_deliveries` per batch. A one-off run uses a single batch, so it changes nothing if it fails.
    """
    options = replace(options, feed_names=landing.names)
    selected_tiers = (
        [] if len(resolve_tiers(tiers)) == len(TIERS) else resolve_tiers(tiers)
    )

    def filter_by_tier(df: DataFrame) -> DataFrame:
        if not selected_tiers:
            return df
        last_year = as_of_year or datetime.now(UTC).year
        return select_feeds(df, last_year, selected_tiers, landing.names).select(
            *df.columns
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deliveries = [row.delivery for row in batch_df.collect()]
        files_df = filter_by_tier(landing.files(deliveries))
        files_by_type = {
            source_type: files_df.where(col("source_type") == source_type)
            for source_type in files_df.agg(collect_set("source_type")).first()[0]
        }
        attempts_df = (
            filter_by_tier(landing.attempts(deliveries)) if follow_log else None
        )
        apply_update(
            warehouse,
            files_by_type.get(CVE_FEED),
            files_by_type.get(CPE_DICT),
            attempts_df,
            options,
        )

    stream_df = landing.follow(max_deliveries if interval else None)
    return start_stream(
        stream_df,
        warehouse,
        "-".join(["updater", *selected_tiers]),
        process_batch,
        interval,
    )


def run_updater(
    warehouse: Warehouse,
    landing: LandingZone,
    tiers: Sequence[str] = (),
    interval: str | None = None,
    options: UpdateOptions = DEFAULT_OPTIONS,
    as_of_year: int | None = None,
    follow_log: bool = True,
    max_deliveries: int = DELIVERIES_PER_BATCH,
) -> None:
    """Run `start_updater` and block until the available data is processed or, with an `interval`, until stopped.

    Raises `FaultyCycleError` if a strict update fails validation.
    """
    initial_faults_layout = warehouse.snapshot().layout(STRICT_FAULTS)
    try:
        query = start_updater(
            warehouse,
            landing,
            tiers,
            interval,
            options,
            as_of_year,
            follow_log,
            max_deliveries,
        )
        query.awaitTermination()
    except StreamingQueryException as exc:
        # Spark propagates only the text of a batch's error, so detect a strict failure by its write to `strict_faults`.
        if warehouse.snapshot().layout(STRICT_FAULTS) == initial_faults_layout:
            raise
        raise FaultyCycleError(find_first_fault(warehouse.read(STRICT_FAULTS))) from exc
    # No micro-batch runs if the landing zone is empty, so the range table may not exist yet.
    apply_update(warehouse, options=options)
