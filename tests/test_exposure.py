"""Test exposure alerts across batches on synthetic data. The full job is also compared with reference SQL elsewhere."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.operators import alerts
from flawmap.operators.packages import select_checkable_packages
from flawmap.plans.exposure import apply_exposure
from flawmap.storage.tables import PACKAGE_EXPOSURE, VULNERABLE_CPES
from tests.support import frames
from tests.support.records import day, item, match, slots
from tests.support.results import bag


def make_revision(cve_id, modified_day, end_version=None, fetched=None):
    return item(
        cve_id,
        modified_day,
        *([match(end_including=end_version)] if end_version else []),
        fetched_at=day(fetched or modified_day),
    )


def make_listing(package_id, version, listed_day):
    return package_id, "main", "tool", version, "acme", "tool", day(listed_day)


def apply_and_collect_alerts(warehouse, revisions, listings):
    spark = warehouse.spark
    with warehouse.transaction() as txn:
        items_df = frames.items(spark, *revisions, first_id=100 * txn.before.version)
        apply_exposure(
            txn, items_df, frames.make_table_df(spark, "package_versions", listings)
        )
    return bag(
        warehouse.read(PACKAGE_EXPOSURE).select(
            "package_id", "raised_at", "cleared_at", "cause"
        )
    )


def test_alerts_handle_consecutive_cves_split_timestamps_and_late_or_duplicate_rows(
    warehouse,
):
    revisions = [
        make_revision("A", 1, "5"),
        make_revision("A", 3),
        make_revision("B", 3, "2"),
        make_revision("B", 5),
    ]
    listings = [
        make_listing(1, "1", 0),
        make_listing(2, "2.0", 1),
        make_listing(3, "4", 2),
        make_listing(4, "4", 3),
        make_listing(5, None, 1),
    ]
    cleared_alert = (3, day(2), day(3), "listed")
    assert apply_and_collect_alerts(warehouse, revisions, listings) == Counter(
        [
            (1, day(1), day(5), "cve_change"),
            (2, day(1), day(5), "listed"),
            cleared_alert,
        ]
    )

    # The next batch has another revision with the same day 5 timestamp, so package 1 was never actually cleared.
    stable_alerts = [(1, day(1), None, "cve_change"), cleared_alert]
    assert apply_and_collect_alerts(
        warehouse, [make_revision("C", 5, "1"), make_revision("D", 7)], listings
    ) == Counter([*stable_alerts, (2, day(1), day(5), "listed")])

    alerts_after_late_rows = apply_and_collect_alerts(
        warehouse,
        [make_revision("E", 4, "2"), make_revision("C", 4, fetched=9)],
        [make_listing(6, "1", 2)],
    )
    assert alerts_after_late_rows == Counter(
        [
            *stable_alerts,
            (2, day(1), day(5), "listed"),
            (2, day(7), None, "cve_change"),
            (6, day(7), None, "listed"),
        ]
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_only_products_with_many_releases_are_split_into_blocks(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    releases = [
        *(("kernel", version) for version in range(300)),
        *(("tool", version) for version in range(0, 300, 7)),
    ]
    events = []
    for product in ["kernel", "tool", "unshipped"] * 40:
        start, (added_at, withdrawn_at) = rng.randrange(300), sorted(
            rng.sample([alerts.OUTSET, *range(6)], 2)
        )
        events += [
            (product, start, start + 20, added_at, 1),
            (product, start, start + 20, withdrawn_at, -1),
        ]

    expected = Counter()
    for product, version in releases:
        release_events = [
            (ts, delta)
            for event_product, start, end, ts, delta in events
            if event_product == product and start <= version <= end
        ]
        for event_time in {ts for ts, _ in release_events}:
            was_exposed, is_exposed = (
                sum(delta for ts, delta in release_events if ts < cutoff) > 0
                for cutoff in (event_time, event_time + 1)
            )
            if was_exposed != is_exposed:
                expected[
                    product, str(version), event_time, is_exposed - was_exposed
                ] += 1

    package_rows = [
        (n, "main", "tool", str(version), "acme", product, day(0))
        for n, (product, version) in enumerate(releases)
    ]
    packages_df = select_checkable_packages(
        frames.make_table_df(spark, "package_versions", package_rows)
    )
    range_rows = [
        (*slots(product, str(start), str(end)), ts, delta)
        for product, start, end, ts, delta in events
    ]
    ranges_df = spark.createDataFrame(
        range_rows, f"{VULNERABLE_CPES.ddl}, moment bigint, step bigint"
    )
    with patch.object(
        alerts, "into_blocks", wraps=alerts.into_blocks
    ) as into_blocks_spy:
        transitions_df = alerts.compute_release_transitions(
            packages_df.drop("package_version"), ranges_df
        ).join(packages_df, [*PRODUCT_COLUMNS, "position"])
    assert (
        bag(transitions_df.select("cpe_product", "package_version", "moment", "step"))
        == expected
    )
    assert {
        row.cpe_product
        for df in into_blocks_spy.call_args.args[:2]
        for row in df.collect()
    } == {"kernel"}
