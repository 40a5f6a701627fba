"""Feed timestamp parsing and UTC date helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    substring,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Feed timestamps are in UTC with minute precision, e.g. 2024-03-09T17:05Z.
_FEED_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z\z"


def parse_feed_time(text: Column) -> Column:
    """Parse a feed timestamp, returning null if the format does not match or the date or time is invalid."""
    with_seconds = concat(substring(text, 1, 16), lit(":00Z"))
    return when(text.rlike(_FEED_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(utc_day_number(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month in `yyyy-MM` format, e.g. 2024-12."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC calendar year."""
    return year(utc_date(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
