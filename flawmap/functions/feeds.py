"""Expressions for classifying feed URLs and the HTTP status of fetch attempts."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    sequence,
    substring_index,
    transform,
    when,
)

# Source types and their file name suffixes.
CVE_FEED = "cve_feed"
CPE_DICT = "cpe_dict"
SUFFIXES = {CVE_FEED: ".json.gz", CPE_DICT: ".xml.gz"}

# Feed tiers and their polling intervals in seconds.
SLOW, FAST, DICT = "slow", "fast", "dict"
PERIOD_SECONDS = {SLOW: 86_400, FAST: 600, DICT: 86_400}
TIERS = tuple(PERIOD_SECONDS)

# The first year that has a yearly feed.
FIRST_YEAR = 2002

# Yearly feeds are ranked by year and processed before these.
_FAST_RANK = 10_000
_DICT_RANK = 10_001

HTTP_OK = 200
HTTP_NOT_MODIFIED = 304


def resolve_tiers(tiers: Iterable[str]) -> list[str]:
    """Validate the requested tiers and return them in processing order. An empty selection means all tiers."""
    requested = set(tiers)
    if unknown := requested - set(TIERS):
        raise ValueError(f"unknown tiers {sorted(unknown)}; choose from {list(TIERS)}")
    return [tier for tier in TIERS if tier in requested or not requested]


def _file_name() -> Column:
    return substring_index("url", "/", -1)


@dataclass(frozen=True)
class FeedNames:
    """A publisher's file naming scheme: `<cve_prefix><year or "modified">.json.gz`, plus the CPE dictionary.

    Feeds are identified by file name only. `base_url` and the folders are used to build download URLs.
    """

    cve_prefix: str
    dictionary: str
    base_url: str
    cve_folder: str
    dictionary_folder: str

    def urls(self, last_year: Column) -> Column:
        """Return an array of all feed URLs up to and including `last_year`, in processing order."""
        base = self.base_url.rstrip("/")
        years = F.filter(
            sequence(lit(FIRST_YEAR), last_year),
            lambda year: year.between(FIRST_YEAR, last_year),
        )
        stems = array_append(years.cast("array<string>"), "modified")
        prefix = lit(f"{base}/{self.cve_folder}/{self.cve_prefix}")
        suffix = lit(SUFFIXES[CVE_FEED])
        cve_urls = transform(stems, lambda stem: concat(prefix, stem, suffix))
        return array_append(
            cve_urls, f"{base}/{self.dictionary_folder}/{self.dictionary}"
        )

    def year(self) -> Column:
        """Extract the year from `url`, or return null if it is not a yearly feed."""
        pattern = rf"\A{re.escape(self.cve_prefix)}([0-9]{{4}})\.json\.gz\z"
        return regexp_extract(_file_name(), pattern, 1).try_cast("int")

    def tier(self, as_of_year: int | Column) -> Column:
        """Return the tier of `url`, or null if it is not a configured feed as of `as_of_year`."""
        return (
            when(_file_name() == f"{self.cve_prefix}modified.json.gz", FAST)
            .when(_file_name() == self.dictionary, DICT)
            .when(self.year().between(FIRST_YEAR, as_of_year), SLOW)
        )

    def rank(self, tier: Column) -> Column:
        """Return the sort rank of `url` in a polling cycle: years ascending, the modified feed, then the dictionary."""
        return (
            when(tier == SLOW, self.year())
            .when(tier == FAST, _FAST_RANK)
            .when(tier == DICT, _DICT_RANK)
        )


# Naming schemes used by the archive and by the National Vulnerability Database.
PLAIN_NAMES = FeedNames(
    "cve-", "cpe-dictionary.xml.gz", "https://feeds.example", "cve", "cpe"
)
NVD_NAMES = FeedNames(
    cve_prefix="nvdcve-1.1-",
    dictionary="official-cpe-dictionary_v2.3.xml.gz",
    base_url="https://nvd.nist.gov/feeds",
    cve_folder="json/cve/1.1",
    dictionary_folder="xml/cpe/dictionary",
)


def period_seconds(tier: Column) -> Column:
    """Return the tier's polling interval in seconds."""
    return coalesce(
        *(when(tier == name, seconds) for name, seconds in PERIOD_SECONDS.items())
    )


def source_type() -> Column:
    """Classify `url` as the CPE dictionary or a CVE feed."""
    return when(col("url").endswith(SUFFIXES[CPE_DICT]), CPE_DICT).otherwise(CVE_FEED)


def is_successful_fetch() -> Column:
    """Check whether a fetch attempt returned a snapshot (200) or confirmed that it is unchanged (304)."""
    return col("http_status").isin(HTTP_OK, HTTP_NOT_MODIFIED)


def snapshot_etag() -> Column:
    """Return the ETag of a 200 response, otherwise null. Error pages also carry ETags, which must be ignored."""
    return when(col("http_status") == HTTP_OK, col("etag"))
