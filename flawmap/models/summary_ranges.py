"""Extracting version ranges from the free text of CVE summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from flawmap.functions.text import ascii_lower

# A version starts with a digit and excludes a sentence-ending full stop.
_VERSION_PATTERN = r"v?([0-9](?:[0-9a-z]|[._~+-](?=[0-9a-z])|\\?\([0-9a-z]+\\?\))*+)"
_OPTIONAL_VERSION_PREFIX = r"(?:versions? )?"

_EXCLUSIVE_END_PHRASES = [
    "before",
    "prior to",
    "earlier than",
    "older than",
    "below",
    "up to but not including",
    "fixed in",
    "<",
]
_INCLUSIVE_END_PHRASES = ["up to and including", "up to", "through", "thru", "<="]
_EXCLUSIVE_START_PHRASES = ["after", "later than", ">"]
_INCLUSIVE_START_PHRASES = ["from", "since", "starting with", ">="]

# Reject numbers followed by a unit: sizes and durations use the same phrases, as in "up to 64 bytes".
_NO_UNIT_LOOKAHEAD = (
    r"(?! (?:bytes?|bits?|[kmg]i?b|characters?|seconds?|minutes?|hours?|days?|times)\b)"
)

_START_WORD = "|".join(_EXCLUSIVE_START_PHRASES + _INCLUSIVE_START_PHRASES)
_END_WORD = "|".join(_EXCLUSIVE_END_PHRASES + _INCLUSIVE_END_PHRASES)

# Each pattern has four capture groups: start phrase, start version, end phrase and end version. A start version
# without a start phrase needs a dot, since in "Office 2019 before 16.1" the 2019 is a product name, not a lower bound.
_RANGE_PATTERNS = [
    rf"({_START_WORD}) {_OPTIONAL_VERSION_PREFIX}{_VERSION_PATTERN},?(?: and| but)? ({_END_WORD}|to) {_OPTIONAL_VERSION_PREFIX}{_VERSION_PATTERN}",
    rf"(between) {_OPTIONAL_VERSION_PREFIX}{_VERSION_PATTERN} (and) {_VERSION_PATTERN}",
    rf"()(?=v?[0-9]+\.){_VERSION_PATTERN} ({_END_WORD}|to) {_OPTIONAL_VERSION_PREFIX}{_VERSION_PATTERN}",
    rf"()()({_END_WORD}) {_OPTIONAL_VERSION_PREFIX}{_VERSION_PATTERN}",
    rf"()()(){_VERSION_PATTERN},? (?:and|or) (?:earlier|older|prior|below|before)\b",
    rf"(){_VERSION_PATTERN},? (?:and|or) (?:later|newer|above)\b()()",
]
_RANGE_MENTION_PATTERN = (
    rf"(?i)(?<![\w.])(?:{'|'.join(_RANGE_PATTERNS)}){_NO_UNIT_LOOKAHEAD}"
)


def _extract_group(group_index: int) -> Column:
    """Extract a capture group from whichever range pattern matches `evidence`, or null if the group is empty."""
    candidates = [
        nullif(regexp_extract("evidence", rf"(?i)\A{pattern}\z", group_index), lit(""))
        for pattern in _RANGE_PATTERNS
    ]
    return coalesce(*candidates)


def extract_ranges(cves: DataFrame) -> DataFrame:
    """Return one row per version range mentioned in a CVE's `summary`, with the matched text as `evidence`."""
    mentions = regexp_extract_all(
        regexp_replace("summary", r"\s+", " "), lit(_RANGE_MENTION_PATTERN), 0
    )
    return cves.select(
        "cve_id", posexplode(array_distinct(mentions)).alias("mention_pos", "evidence")
    ).select(
        "cve_id",
        "mention_pos",
        # Strip trailing ".x" wildcards, so that "2.x before 2.4" starts at version 2.
        regexp_replace(_extract_group(2), r"(?i)(?:\.x)+\z", "").alias("start_version"),
        _extract_group(4).alias("end_version"),
        ascii_lower(_extract_group(1))
        .isin(_EXCLUSIVE_START_PHRASES)
        .eqNullSafe(True)
        .alias("start_version_excluded"),
        ascii_lower(_extract_group(3))
        .isin(_EXCLUSIVE_END_PHRASES)
        .eqNullSafe(True)
        .alias("end_version_excluded"),
        "evidence",
    )
