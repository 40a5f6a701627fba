"""Parse and format CPE 2.3 names: `cpe:2.3:` followed by eleven colon-separated fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# CPE name fields, in the order defined by the specification.
NAME_FIELDS = [
    "cpe_part",
    "cpe_vendor",
    "cpe_product",
    "cpe_version",
    "cpe_update",
    "cpe_edition",
    "cpe_lang",
    "cpe_sw_edition",
    "cpe_target_sw",
    "cpe_target_hw",
    "cpe_other",
]
PREFIX = ["cpe", "2.3"]

# Field values with special meaning.
ANY = "*"
NOT_APPLICABLE = "-"
APPLICATION = "a"
OPERATING_SYSTEM = "o"

_FIELD_COUNT = len(PREFIX) + len(NAME_FIELDS)
_FIELD_PATTERN = r"[^:\\]*+(?:\\.[^:\\]*+)*+"
_ESCAPE_OR_DANGLING_BACKSLASH = r"(?s)(\\.)|\\\z"


def _field_index(field_name: str) -> int:
    return len(PREFIX) + NAME_FIELDS.index(field_name)


def has_all_fields(cpe_name: Column) -> Column:
    """Apply the `is_well_formed` check to an unsplit CPE name."""
    escape_aware_check = cpe_name.rlike(
        rf"(?s)\A(?:{_FIELD_PATTERN}:){{{_FIELD_COUNT - 1}}}+{_FIELD_PATTERN}\\?\z"
    )
    colon_count = octet_length(cpe_name) - octet_length(replace(cpe_name, lit(":")))
    return when(cpe_name.contains("\\"), escape_aware_check).otherwise(
        colon_count == _FIELD_COUNT - 1
    )


def is_pinned_name(cpe_name: Column) -> Column:
    """Apply the `is_pinned` check to a well-formed, unsplit CPE name."""
    return ~cpe_name.rlike(
        rf"(?s)\A(?:{_FIELD_PATTERN}:){{{_field_index('cpe_version')}}}+[{ANY}{NOT_APPLICABLE}]:"
    )


def split_name(cpe_name: Column) -> Column:
    """Split a CPE name on unescaped colons, keeping the prefix.

    A backslash escapes the next character and both stay in the field; a dangling trailing backslash is dropped.
    Most names have no backslash and take a fast path that skips the regular expressions.
    """
    terminated = concat(
        regexp_replace(cpe_name, _ESCAPE_OR_DANGLING_BACKSLASH, "$1"), lit(":")
    )
    escape_aware_split = regexp_extract_all(
        terminated, lit(f"(?s)({_FIELD_PATTERN}):"), 1
    )
    return when(cpe_name.contains("\\"), escape_aware_split).otherwise(
        split(cpe_name, ":")
    )


def is_well_formed(fields: Column) -> Column:
    """Check that a split name has the expected number of fields. The prefix value is not validated."""
    return array_size(fields) == _FIELD_COUNT


def field(fields: Column, field_name: str) -> Column:
    """Extract one of `NAME_FIELDS` from a split name."""
    return get(fields, _field_index(field_name))


def select_fields(fields: Column, field_names: Sequence[str]) -> list[Column]:
    """Extract several of `NAME_FIELDS` from a split name, each aliased to its field name."""
    return [field(fields, name).alias(name) for name in field_names]


def format_name(values: Mapping[str, Column]) -> Column:
    """Build a CPE name from already escaped fields. Omitted fields default to `*`; any null field yields null."""
    parts = [lit(":".join(PREFIX))]
    for name in NAME_FIELDS:
        parts += [lit(":"), values.get(name, lit(ANY))]
    return concat(*parts)


def is_pinned(fields: Column) -> Column:
    """Check whether a split name identifies a specific release."""
    return ~field(fields, "cpe_version").isin(ANY, NOT_APPLICABLE)


def release_version(fields: Column) -> Column:
    """Concatenate version and update (`1.0rc1`), adding a hyphen if the update starts with a digit (`1.0-2`)."""
    version = field(fields, "cpe_version")
    update = field(fields, "cpe_update")
    return (
        when(update.isin(ANY, NOT_APPLICABLE), version)
        .when(update.rlike(r"\A\p{Nd}"), concat(version, lit("-"), update))
        .otherwise(concat(version, update))
    )


def format_vendor_product(
    vendor: Column | str = "cpe_vendor", product: Column | str = "cpe_product"
) -> Column:
    """Format a product as a `vendor:product` string."""
    return concat(vendor, lit(":"), product)
