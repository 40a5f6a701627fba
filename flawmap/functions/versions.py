"""Encode software versions as string sort keys that Spark can sort, compare and aggregate natively.

A version is tokenized into case-insensitive runs of ASCII digits or ASCII letters. Versions are compared token by
token, with the shorter one zero-padded, and pre-release word < zero < other word < positive number:

    1a1 = 1alpha1 < 1rc1 < 1 = 1.0 < 1a < 1.02 = 1-2 < 1.10

Each token is encoded as an uppercase type prefix, followed by a value that orders it within that type:

    A  a pre-release word, followed by its rank
    B  a zero in a run of zeros before a pre-release word, which sorts below the padding
    C  the terminator, representing the trailing zero padding
    D  any other zero
    E  any other word, followed by the word itself
    F  a positive number: repeated once per digit so that longer numbers sort later, followed by the digits

Every key ends with its only C, so no key is a prefix of another.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    transform,
    when,
)

from flawmap.functions.arrays import bind_once
from flawmap.functions.text import ascii_lower

# Pre-release words and their ranks, earliest first.
PRE_RELEASE_RANKS = {
    "dev": 0,
    "snapshot": 0,
    "alpha": 1,
    "beta": 2,
    "milestone": 3,
    "pre": 4,
    "preview": 4,
    "rc": 5,
}

# Matches a word, a number without its leading zeros, or the last digit of an all-zero number.
_TOKEN_PATTERN = r"[a-z]+|[1-9][0-9]*|0(?![0-9])"

_MIN_KEY_SENTINEL = ""
_MAX_KEY_SENTINEL = "Z"
_SUCCESSOR_SUFFIX = "+"


def _encode_token(token: Column) -> Column:
    encoded_number = concat(repeat(lit("F"), octet_length(token)), token)
    encoded = when(token == "0", "D").when(token < "a", encoded_number)
    for word, rank in PRE_RELEASE_RANKS.items():
        encoded = encoded.when(token == word, f"A{rank}")
    return encoded.otherwise(concat(lit("E"), token))


@cache
def version_key(column: str) -> Column:
    """Return the sort key for a version column. Equivalent versions get the same key and nulls are preserved."""
    normalized = ascii_lower(column)
    for letter, word in (("a", "alpha"), ("b", "beta")):
        normalized = regexp_replace(normalized, f"(?<![a-z]){letter}(?=[0-9])", word)
    normalized = when(col(column).rlike("[A-Za-z]"), normalized).otherwise(col(column))
    encoded = array_join(
        transform(
            regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0), _encode_token
        ),
        "",
    )
    return concat(regexp_replace(rtrim(encoded, lit("D")), "D(?=D*A)", "B"), lit("C"))


def compare_versions(left: str, right: str) -> Column:
    """Return -1, 0 or 1 if the version in column `left` is less than, equal to or greater than that in `right`."""
    key_pair = array(version_key(left), version_key(right))
    return bind_once(
        key_pair,
        lambda keys: when(keys[0] < keys[1], -1).otherwise(
            (keys[0] > keys[1]).cast("int")
        ),
    )


def _encode_boundary(column: str, use_successor: Column, unbounded_key: str) -> Column:
    encoded = concat(
        version_key(column), when(use_successor, _SUCCESSOR_SUFFIX).otherwise("")
    )
    return coalesce(encoded, lit(unbounded_key))


def range_lower_bound() -> Column:
    """Return the inclusive lower bound of a row's range, which contains `key` if `opens <= key < closes`."""
    return _encode_boundary(
        "start_version", col("start_version_excluded"), _MIN_KEY_SENTINEL
    )


def range_upper_bound() -> Column:
    """Return the exclusive upper bound of a row's range; see `range_lower_bound`."""
    return _encode_boundary(
        "end_version", ~col("end_version_excluded"), _MAX_KEY_SENTINEL
    )


def range_bounds_above(key_column: str) -> dict[str, Column]:
    """Return the `opens` and `closes` bounds covering all versions strictly greater than a version key."""
    return {
        "opens": concat(key_column, lit(_SUCCESSOR_SUFFIX)),
        "closes": lit(_MAX_KEY_SENTINEL),
    }


def boundary_key(boundary_column: str) -> Column:
    """Return the version key of a range bound, whether inclusive or exclusive."""
    return rtrim(col(boundary_column), lit(_SUCCESSOR_SUFFIX))
