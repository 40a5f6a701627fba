"""Merge delivered revisions (valid CVE items) into the CVE table.

The result is equivalent to applying the revisions sequentially in arrival order: a revision is *accepted* if its
CVE is new or it is strictly newer than the row stored at that point, and it then overwrites the entire row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    split,
)

from flawmap.columns import REVISION_KEY_COLUMNS
from flawmap.distributed.rows import first_per_key, lookup_join, union_by_name
from flawmap.distributed.scans import max_before, scan
from flawmap.functions.cpe import split_name
from flawmap.functions.entries import extract_vendor_product_pairs
from flawmap.functions.matches import PACKAGED_SYSTEMS
from flawmap.operators.items import get_latest_items, with_entries


def select_accepted_revisions(
    revisions: DataFrame,
    cves: DataFrame,
    *columns: Column | str,
    order: Sequence[str] = ("arrival",),
) -> DataFrame:
    """Return the accepted revisions, including those superseded later in the same batch.

    The result has `cve_id`, `last_modified`, the `order` columns, the given `columns`, and `previous_last_modified`,
    the timestamp of the row that the revision replaced. Only the first delivery of a revision can be accepted,
    so duplicates and redeliveries are dropped before sorting.
    """
    first_deliveries = first_per_key(
        revisions.select(*REVISION_KEY_COLUMNS, *order, *columns),
        REVISION_KEY_COLUMNS,
        *order,
    )
    stored_timestamps = cves.select("cve_id", col("last_modified").alias("_stored"))
    newer_revisions = lookup_join(
        first_deliveries, stored_timestamps, ["cve_id"]
    ).where("_stored IS NULL OR last_modified > _stored")
    return (
        scan(newer_revisions, ["cve_id"], order, _delivered=max_before("last_modified"))
        .where("_delivered IS NULL OR last_modified > _delivered")
        .withColumn("previous_last_modified", coalesce("_delivered", "_stored"))
        .drop("_stored", "_delivered")
    )


def merge_revisions(
    cves: DataFrame,
    revisions: DataFrame,
    *columns: str,
    ties: Sequence[str] = (),
    systems: tuple[str, ...] = PACKAGED_SYSTEMS,
) -> DataFrame:
    """Merge revisions in a single shuffle and return `matches`, `cpe_pairs` and `columns` for every CVE.

    Ties are broken by the revisions' `ties` columns, then by `arrival`. Stored rows have neither, so they win ties.
    """
    candidates = union_by_name(
        revisions.select(
            *REVISION_KEY_COLUMNS, *columns, *ties, "arrival", "or_matches"
        ),
        cves.select(*REVISION_KEY_COLUMNS, *columns, col("matches").alias("_stored")),
    )
    latest = with_entries(
        get_latest_items(candidates, *columns, "or_matches", "_stored", ties=ties),
        systems,
    )
    merged = latest.withColumn("matches", coalesce("matches", "_stored")).drop(
        "_stored"
    )
    return merged.withColumn("cpe_pairs", extract_vendor_product_pairs("matches"))


def find_mass_withdrawals(accepted: DataFrame) -> DataFrame:
    """Return the `fetch_id` of each snapshot in which more than half of the accepted revisions have no `matches`."""
    is_mass_withdrawal = 2 * count_if(isnull("matches")) > count("*")
    return (
        accepted.groupBy("arrival.fetch_id")
        .agg(is_mass_withdrawal.alias("spoiled"))
        .where("spoiled")
        .select("fetch_id")
    )


def build_update_log(accepted: DataFrame, escape_aware: bool = False) -> DataFrame:
    """Return one row per product of each accepted revision, whether or not its ranges changed.

    Existing consumers expect vendor and product to be the first two parts of `cpe_pair` split on every colon,
    which truncates names containing an escaped colon. Set `escape_aware` to preserve such names.
    """
    pair = col("cpe_pair")
    parts = split_name(pair) if escape_aware else split(pair, ":")
    pairs = accepted.withColumn("cpe_pair", explode("cpe_pairs"))
    return pairs.withColumns(
        {"cpe_vendor": get(parts, 0), "cpe_product": get(parts, 1)}
    )
