"""Validate, parse and filter the CPE matches in a CVE's configuration.

A *raw* match is a feed's `cpe_match` element. A parsed *match* adds `fields`, so its CPE name is split only once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, struct, when

from flawmap.columns import PRODUCT_KEY_COLUMNS
from flawmap.functions import cpe

VERSION_BOUND_FIELDS = [
    "version_start_including",
    "version_start_excluding",
    "version_end_including",
    "version_end_excluding",
]
RAW_FIELDS = ["vulnerable", "cpe23_uri", *VERSION_BOUND_FIELDS]

# Operating systems that repositories ship as packages, in vendor:product format.
PACKAGED_SYSTEMS = ("linux:kernel", "linux:linux_kernel", "xen:xen")


def match_fault(raw: Column) -> Column:
    """Return the validation error code for a raw match, or null if it is valid."""
    cpe_name = raw["cpe23_uri"]
    has_bound = coalesce(*(raw[bound] for bound in VERSION_BOUND_FIELDS)).isNotNull()
    return (
        when(raw["vulnerable"].isNull() | cpe_name.isNull(), "missing_key")
        .when(~cpe.has_all_fields(cpe_name), "bad_name")
        .when(has_bound & cpe.is_pinned_name(cpe_name), "pinned_with_bounds")
    )


def parse_match(raw: Column) -> Column:
    """Parse a raw match. A null input yields a struct of null fields."""
    raw_columns = [raw[name].alias(name) for name in RAW_FIELDS]
    return struct(*raw_columns, cpe.split_name(raw["cpe23_uri"]).alias("fields"))


def drop_reason(
    match: Column, packaged_systems: tuple[str, ...] = PACKAGED_SYSTEMS
) -> Column:
    """Return the reason a valid match is irrelevant to packaged software, or null if it is usable."""
    fields = match["fields"]
    part = cpe.field(fields, "cpe_part")
    vendor_product = cpe.format_vendor_product(
        cpe.field(fields, "cpe_vendor"), cpe.field(fields, "cpe_product")
    )
    is_packaged = (part == cpe.APPLICATION) | (
        (part == cpe.OPERATING_SYSTEM) & vendor_product.isin(list(packaged_systems))
    )
    return (
        when(~match["vulnerable"], "not_vulnerable")
        .when(cpe.field(fields, "cpe_version") == cpe.NOT_APPLICABLE, "no_version")
        .when(~is_packaged, "other_platform")
    )


def is_usable(
    match: Column, packaged_systems: tuple[str, ...] = PACKAGED_SYSTEMS
) -> Column:
    """Check whether a valid match marks versions of an application or one of `packaged_systems` as vulnerable."""
    return drop_reason(match, packaged_systems).isNull()


def range_kind(match: Column) -> Column:
    """Classify a match as `wildcard`, `not_applicable` or `pinned` based on its CPE version field."""
    version = cpe.field(match["fields"], "cpe_version")
    return (
        when(version == cpe.ANY, "wildcard")
        .when(version == cpe.NOT_APPLICABLE, "not_applicable")
        .otherwise("pinned")
    )


def range_columns(match: Column) -> list[Column]:
    """Return the four version range columns of a match.

    A wildcard uses the given bounds, a pinned name is a single-release range, and `-` has no bounds.
    If one side has both an inclusive and an exclusive bound, the inclusive bound supplies the version but the
    side is still flagged as excluded.
    """
    fields = match["fields"]
    is_wildcard = cpe.field(fields, "cpe_version") == cpe.ANY
    pinned_version = when(cpe.is_pinned(fields), cpe.release_version(fields))
    versions, flags = [], []
    for side in ("start", "end"):
        inclusive = match[f"version_{side}_including"]
        exclusive = match[f"version_{side}_excluding"]
        version = when(is_wildcard, coalesce(inclusive, exclusive)).otherwise(
            pinned_version
        )
        versions.append(version.alias(f"{side}_version"))
        flags.append(
            (is_wildcard & exclusive.isNotNull()).alias(f"{side}_version_excluded")
        )
    return versions + flags


def entry_columns(match: Column) -> list[Column]:
    """Return the twelve entry columns of a match: its product key and version range."""
    return [
        *cpe.select_fields(match["fields"], PRODUCT_KEY_COLUMNS),
        *range_columns(match),
    ]
