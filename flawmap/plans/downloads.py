"""List the feeds due for download and record the responses. Any HTTP client can perform the requests."""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flawmap.filesystem import HadoopDirectory
from flawmap.functions.feeds import (
    FAST,
    HTTP_OK,
    PERIOD_SECONDS,
    PLAIN_NAMES,
    FeedNames,
)
from flawmap.operators.feeds import compute_freshness
from flawmap.operators.outcomes import get_last_applied_etags
from flawmap.operators.schedule import explode_calendar_feeds
from flawmap.sources.archive import SCHEMAS
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import FETCH_OUTCOMES, SOURCES
from flawmap.storage.warehouse import Warehouse

_TIEBREAK_BITS = 20


@dataclass(frozen=True)
class Download:
    """A download attempt. If it returned a snapshot, `path` is the gzip file, which executors must be able to read."""

    url: str
    fetched_at: datetime
    path: str | None = None
    http_status: int = HTTP_OK
    etag: str | None = None

    @property
    def fetch_id(self) -> int:
        """An id that sorts in arrival order: epoch milliseconds in the high bits, a hash tiebreaker in the low bits."""
        milliseconds = (
            int(self.fetched_at.timestamp()) * 1000
            + self.fetched_at.microsecond // 1000
        )
        digest = zlib.crc32(f"{self.url} {self.fetched_at.microsecond}".encode())
        return milliseconds << _TIEBREAK_BITS | digest % (1 << _TIEBREAK_BITS)


def record_downloads(landing: LandingZone, downloads: Iterable[Download]) -> None:
    """Write attempts and their snapshots to the landing zone atomically, in one job and one delivery."""
    rows = [
        {
            **vars(download),
            "fetch_id": download.fetch_id,
            "cycle_no": int(download.fetched_at.timestamp()) // PERIOD_SECONDS[FAST],
            "download": download.path
            and HadoopDirectory(landing.spark, download.path).uri,
        }
        for download in downloads
    ]
    landing.deliver_downloads(
        landing.spark.createDataFrame(rows, f"{SCHEMAS['fetch_log']}, download string")
    )


def get_due_feeds(
    warehouse: Warehouse,
    as_of: datetime,
    feed_names: FeedNames = PLAIN_NAMES,
    tiers: Sequence[str] = (),
) -> DataFrame:
    """Return the `url` and the `etag` to send for each feed in `tiers` that is due at `as_of`, in fetch order.

    Feeds are derived from the calendar and the base URL in `feed_names`, so all are due for a new warehouse. An ETag
    is returned only after its snapshot has been fully applied.
    """
    tables = warehouse.snapshot()
    ledger = tables.read(SOURCES)
    feeds = explode_calendar_feeds(
        warehouse.spark.range(1).select(lit(as_of).alias("clock")), feed_names, tiers
    )
    due_feeds = feeds.join(
        compute_freshness(feeds, ledger, as_of, feed_names).where("due"),
        "url",
        "left_semi",
    )
    with_etags = due_feeds.join(
        get_last_applied_etags(tables.read(FETCH_OUTCOMES), ledger), "url", "left"
    )
    return with_etags.orderBy("feed_rank").select("url", "etag")
