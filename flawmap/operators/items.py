"""Validate CVE records and extract product keys and version ranges from their configurations.

An *item* is one delivery of one CVE record, either already unpacked (`item_id`) or read from a file (`file_id`,
`item_pos`). Only the matches directly inside top-level `OR` nodes are read. Validation and extraction are both
row-level transformations and need no shuffle. Validation is cheap, extraction is expensive, and most deliveries
duplicate known data, so jobs should filter to the items they need before extracting entries.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    unix_micros,
    when,
    zip_with,
)

from flawmap.columns import ENTRY_COLUMNS, PRODUCT_COLUMNS, REVISION_KEY_COLUMNS
from flawmap.distributed.rows import with_columns_evaluated_once, first_per_key
from flawmap.functions import cpe
from flawmap.functions.arrays import (
    empty_if_null,
    sorted_distinct,
    value_counts,
    total_length,
)
from flawmap.functions.entries import extract_vendor_product_pairs
from flawmap.functions.matches import (
    PACKAGED_SYSTEMS,
    drop_reason,
    entry_columns,
    is_usable,
    match_fault,
    parse_match,
    range_columns,
    range_kind,
)
from flawmap.functions.times import parse_feed_time

MATCH_POSITION = ["item_id", "node_pos", "match_pos"]

_ARRIVAL_FIELDS = {
    "fetch_id": "bigint",
    "file_id": "bigint",
    "item_pos": "int",
    "item_id": "bigint",
}


@cache
def _or_match_lists() -> Column:
    """Return one array per top-level node: the raw matches for an `OR` node, and an empty array otherwise."""
    return zip_with(
        "nodes.node_operator",
        "nodes.cpe_match",
        lambda operator, raw_matches: empty_if_null(
            when(operator == "OR", raw_matches)
        ),
    )


@cache
def _validation_errors() -> Column:
    operators = col("_operators")
    item_errors = array(
        when(isnull("cve_id"), "missing_id"),
        when(isnull("published"), "bad_date"),
        when(isnull("last_modified"), "bad_date"),
        when(operators.isNull(), "missing_nodes"),
    )
    node_errors = transform(
        empty_if_null(operators),
        lambda operator: when(operator.isNull(), "missing_operator"),
    )
    return array_compact(
        concat(item_errors, node_errors, transform("or_matches", match_fault))
    )


@cache
def _filter_usable_matches(systems: tuple[str, ...]) -> Column:
    return F.filter(
        transform("or_matches", parse_match), lambda match: is_usable(match, systems)
    )


@cache
def _distinct_entries(systems: tuple[str, ...]) -> Column:
    def dedup_key(match: Column) -> Column:
        return struct(
            *range_columns(match), *cpe.select_fields(match["fields"], cpe.NAME_FIELDS)
        )

    distinct_matches = sorted_distinct(
        transform(_filter_usable_matches(systems), dedup_key)
    )
    return transform(
        distinct_matches,
        lambda match: struct(*(match[name].alias(name) for name in ENTRY_COLUMNS)),
    )


@cache
def usable_products(systems: tuple[str, ...] = PACKAGED_SYSTEMS) -> Column:
    """Return the vendor and product of each usable match in a validated item."""
    return transform(
        _filter_usable_matches(systems),
        lambda match: struct(*cpe.select_fields(match["fields"], PRODUCT_COLUMNS)),
    )


def with_header(items: DataFrame) -> DataFrame:
    """Add `published` and `last_modified` (null if unparseable) and `arrival`, the sort key for delivery order."""
    existing_cols = items.columns
    arrival_exprs = [
        name if name in existing_cols else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _ARRIVAL_FIELDS.items()
    ]
    timestamp_cols = {
        name: parse_feed_time(col(f"{name}_date"))
        for name in ("published", "last_modified")
    }
    return with_columns_evaluated_once(items, **timestamp_cols).withColumn(
        "arrival", expr(f"struct({', '.join(arrival_exprs)})")
    )


def validate_items(items: DataFrame) -> DataFrame:
    """Add the header columns, the raw `OR` matches and `faults`, which has one reason per error and is empty if valid.

    The matches are grouped by node in `or_lists` and flattened in `or_matches`.
    """
    # Extract these fields from `nodes` first so that nested schema pruning can skip the rest of the tree.
    extracted = items.withColumns(
        {"_operators": col("nodes.node_operator"), "or_lists": _or_match_lists()}
    )
    parsed = with_header(extracted).withColumn(
        "or_matches", empty_if_null(flatten("or_lists"))
    )
    return parsed.withColumn("faults", _validation_errors()).drop("_operators")


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Validate the items and return those with no errors."""
    return validate_items(items).where(size("faults") == 0).drop("faults")


def with_entries(
    validated_items: DataFrame, systems: tuple[str, ...] = PACKAGED_SYSTEMS
) -> DataFrame:
    """Replace `or_matches` with `matches` (the item's entries) and `cpe_pairs`; both are null if there are no entries.

    Usable matches are deduplicated on their full CPE name and range. An entry omits the name's part,
    version and update, so two different matches can produce identical entries, and both are kept.
    """
    return _with_matches(validated_items, _distinct_entries(systems))


def with_products(
    validated_items: DataFrame, systems: tuple[str, ...] = PACKAGED_SYSTEMS
) -> DataFrame:
    """Like `with_entries`, but `matches` holds only the distinct products. Cheaper for jobs that ignore versions."""
    return _with_matches(validated_items, sorted_distinct(usable_products(systems)))


def _with_matches(validated_items: DataFrame, entries: Column) -> DataFrame:
    items_with_entries = with_columns_evaluated_once(validated_items, _entries=entries)
    items_with_matches = items_with_entries.withColumn(
        "matches", when(size("_entries") > 0, col("_entries"))
    )
    return items_with_matches.withColumn(
        "cpe_pairs", extract_vendor_product_pairs("matches")
    ).drop("or_matches", "_entries")


def get_latest_items(
    validated_items: DataFrame, *columns: Column | str, ties: Sequence[str] = ()
) -> DataFrame:
    """Return `columns` of each CVE's most recently modified item, breaking ties by `ties`, then `arrival`, ascending."""
    projected = validated_items.select(
        *REVISION_KEY_COLUMNS, *ties, "arrival", *columns
    )
    return first_per_key(
        projected, ["cve_id"], -unix_micros("last_modified"), *ties, "arrival"
    )


def explode_or_matches(validated_items: DataFrame) -> DataFrame:
    """Explode validated items to one row per parsed `match` in their `OR` nodes, with `node_pos` and `match_pos`."""
    match_lists = validated_items.select(
        "*", posexplode("or_lists").alias("node_pos", "_list")
    )
    raw_matches = match_lists.select(
        "*", posexplode("_list").alias("match_pos", "_raw")
    )
    return with_columns_evaluated_once(
        raw_matches, match=parse_match(col("_raw"))
    ).drop("_list", "_raw")


def extract_match_ranges(items: DataFrame) -> DataFrame:
    """Return the range kind and bounds of every `OR` match with a well-formed CPE name, even in invalid items."""
    match = col("match")
    well_formed_matches = explode_or_matches(validate_items(items)).where(
        cpe.is_well_formed(match["fields"])
    )
    return well_formed_matches.select(
        *MATCH_POSITION, range_kind(match).alias("range_kind"), *range_columns(match)
    ).distinct()


def explode_usable_matches(
    items: DataFrame, systems: tuple[str, ...] = PACKAGED_SYSTEMS
) -> DataFrame:
    """Explode valid items to one row per usable match, adding the match's position and entry columns."""
    match = col("match")
    usable_matches = explode_or_matches(filter_valid_items(items)).where(
        is_usable(match, systems)
    )
    return usable_matches.select("*", *entry_columns(match)).drop("match")


def build_drop_report(
    items: DataFrame, systems: tuple[str, ...] = PACKAGED_SYSTEMS
) -> DataFrame:
    """Count each assigner's usable matches and its dropped matches by drop reason."""

    def labeled_count(label: str, occurrences: Column) -> Column:
        return struct(lit(label).alias("label"), occurrences.alias("occurrences"))

    def classify_match(match: Column) -> Column:
        return coalesce(drop_reason(match, systems), lit("usable"))

    top_level_count = total_length(col("nodes.cpe_match"))
    nested_count = total_length(flatten(array_compact("nodes.children"))["cpe_match"])
    parsed_counts = value_counts(
        transform(transform("or_matches", parse_match), classify_match)
    )
    skipped_counts = array(
        labeled_count("nested", nested_count),
        labeled_count("not_or", top_level_count - size("or_matches")),
    )
    invalid_counts = array(
        labeled_count("invalid_item", top_level_count + nested_count)
    )
    outcome_counts = when(size("faults") > 0, invalid_counts).otherwise(
        concat(skipped_counts, parsed_counts)
    )
    return (
        validate_items(items)
        .select("item_id", "assigner", "cve_id", inline(outcome_counts))
        .where("occurrences > 0")
        .distinct()
        .groupBy("assigner", col("label").alias("outcome"))
        .agg(
            F.sum("occurrences").alias("entry_count"),
            count_distinct("cve_id").alias("cve_count"),
        )
    )
