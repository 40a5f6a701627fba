"""Expressions for a CVE's `matches` column: an array of entries, each a product key and a version range.

Consumers exchange it as JSON, where each entry is a twelve-element array in `ENTRY_COLUMNS` order.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from flawmap.columns import (
    ENTRY_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_KEY_COLUMNS,
    RANGE_BOUND_COLUMNS,
    RANGE_FLAG_COLUMNS,
)
from flawmap.functions.arrays import bind_once
from flawmap.functions.cpe import format_vendor_product


def parse_entries_json(column: str) -> Column:
    """Parse the JSON into one array of twelve strings per entry."""
    return from_json(column, "array<array<string>>")


def cast_entry_fields(values: Column) -> list[Column]:
    """Convert an entry's twelve strings to named, typed columns."""
    return [
        (values[i] == "true" if name in RANGE_FLAG_COLUMNS else values[i]).alias(name)
        for i, name in enumerate(ENTRY_COLUMNS)
    ]


@cache
def entries_from_json(column: str) -> Column:
    """Deserialize JSON into typed entry structs, preserving their order."""
    return transform(
        parse_entries_json(column), lambda values: struct(*cast_entry_fields(values))
    )


def _lowercase_json_escapes(json: Column) -> Column:
    """Lowercase the hex digits in Unicode escapes, masking escaped backslashes with a character invalid in JSON."""
    parts = split(replace(json, lit(r"\\"), lit("\1")), r"(?=\\u)|(?<=\\u[0-9A-F]{4})")
    lowercased = transform(
        parts, lambda part: when(part.startswith(r"\u"), lower(part)).otherwise(part)
    )
    return when(
        json.contains(r"\u"), replace(array_join(lowercased, ""), lit("\1"), lit(r"\\"))
    ).otherwise(json)


def entries_to_json(column: str) -> Column:
    """Serialize entries to canonical JSON: no whitespace, minimal lowercase escapes, sorted by serialized value."""

    def serialize_entry(entry: Column) -> Column:
        strings_json = bind_once(
            to_json(
                array(
                    *(
                        entry[name]
                        for name in [*PRODUCT_KEY_COLUMNS, *RANGE_BOUND_COLUMNS]
                    )
                )
            ),
            _lowercase_json_escapes,
        )
        flags = [entry[flag].cast("string") for flag in RANGE_FLAG_COLUMNS]
        return concat(concat_ws(",", rtrim(strings_json, lit("]")), *flags), lit("]"))

    return concat(
        lit("["),
        array_join(sort_array(transform(column, serialize_entry)), ","),
        lit("]"),
    )


def extract_products(column: str) -> Column:
    """Return the distinct `(cpe_vendor, cpe_product)` structs of the entries."""
    return array_distinct(
        transform(
            column,
            lambda entry: struct(
                *(entry[name].alias(name) for name in PRODUCT_COLUMNS)
            ),
        )
    )


def extract_vendor_product_pairs(column: str) -> Column:
    """Return the distinct `vendor:product` strings of the entries, sorted by code point."""
    pairs = transform(
        column,
        lambda entry: format_vendor_product(entry["cpe_vendor"], entry["cpe_product"]),
    )
    return sort_array(array_distinct(pairs))
