"""Tests for the incremental update, using a few synthetic files, some of them deliberately truncated."""

from collections import Counter

import pytest

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.plans.migration import import_stored_tables
from flawmap.plans.options import WITHOUT_RANGES, UpdateOptions
from flawmap.plans.update import FaultyCycleError, apply_update
from flawmap.queries.updates import StoppingWarehouse
from flawmap.storage.tables import (
    APPLIED_FILES,
    CPE_DICTIONARY,
    CPE_UPDATES,
    CVES,
    QUARANTINE,
    SOURCES,
    STRICT_FAULTS,
    VULNERABLE_CPES,
)
from tests.support import frames
from tests.support.records import (
    DICTIONARY_URL,
    day,
    make_dictionary_body,
    make_document,
    entry,
    make_feed_body,
    make_fetch,
    item,
    match,
    name,
    slots,
)
from tests.support.results import bag, dicts


def feed(file_id, *items, **fetch_columns):
    return make_document(file_id, make_feed_body(*items), **fetch_columns)


def make_dictionary_file(file_id, fetch_id, *entries, cut=False):
    body = make_dictionary_body(*entries)
    return make_document(
        file_id,
        body.removesuffix("</cpe-list>\n") if cut else body,
        fetch_id,
        DICTIONARY_URL,
    )


def apply_feeds(warehouse, *files, options=UpdateOptions()):
    apply_update(
        warehouse, feeds=frames.documents(warehouse.spark, *files), options=options
    )


def read_sorted_rows(warehouse, table, *columns):
    return sorted(bag(warehouse.read(table).select(*columns)).elements())


def make_item_with_products(cve_id, modified_day, *products):
    return item(
        cve_id,
        modified_day,
        *(match(name(product, vendor="v")) for product in products)
    )


ARRIVALS = [
    make_item_with_products("A", 9, "x"),
    make_item_with_products("A", 10, "x"),
    make_item_with_products("A", 12, "p"),
    make_item_with_products("A", 11, "x"),
    make_item_with_products("A", 13, "p", "q"),
    make_item_with_products("B", 1, "foo\\:bar"),
    make_item_with_products("B", 2),
]


@pytest.mark.parametrize(
    "batches", [[range(7)], [range(3), range(3, 6), [6]], [range(4), range(2, 7)]]
)
def test_logs_every_strictly_newer_revision_regardless_of_batch_boundaries(
    spark, warehouse, batches
):
    with warehouse.transaction() as txn:
        txn.replace(
            CVES,
            CVES.pad(frames.make_cves_df(spark, ("A", 10, slots("old", vendor="v")))),
        )
    for batch in batches:
        apply_feeds(
            warehouse,
            *(feed(i + 1, ARRIVALS[i]) for i in batch),
            options=WITHOUT_RANGES
        )

    cves = dicts(warehouse.read(CVES).orderBy("cve_id"))
    assert [(cve["last_modified"], cve["cpe_pairs"]) for cve in cves] == [
        (day(13), ["v:p", "v:q"]),
        (day(2), None),
    ]
    assert read_sorted_rows(warehouse, CPE_UPDATES, *PRODUCT_COLUMNS) == [
        ("v", "foo\\"),
        ("v", "p"),
        ("v", "p"),
        ("v", "q"),
    ]
    assert read_sorted_rows(warehouse, SOURCES, "total_updates") == [(4,)]


def test_escape_aware_option_preserves_escaped_colons_in_update_log(warehouse):
    apply_feeds(
        warehouse,
        feed(1, ARRIVALS[5]),
        options=UpdateOptions(escape_aware=True, create_ranges=False),
    )
    assert read_sorted_rows(warehouse, CPE_UPDATES, *PRODUCT_COLUMNS) == [
        ("v", "foo\\:bar")
    ]


def test_update_is_idempotent(spark, warehouse):
    inputs = {
        "feeds": frames.documents(
            spark, feed(1, item("A", 1, match()), item(None, 1)), make_document(2, "{")
        ),
        "dictionaries": frames.documents(
            spark, make_dictionary_file(1, 3, entry(name()), entry("short"))
        ),
        "attempts": frames.attempts(spark, (1, 200, "e1"), (2, 200, None)),
    }
    apply_update(warehouse, **inputs)
    first = warehouse.snapshot()
    apply_update(warehouse, **inputs)
    second = warehouse.snapshot()

    assert second == first
    quarantined = {
        (row.source_type, row.file_id, row.record_pos): row
        for row in second.read(QUARANTINE).collect()
    }
    assert {key: row.reasons for key, row in quarantined.items()} == {
        ("cve_feed", 1, 1): ["missing_id"],
        ("cve_feed", 2, None): ["broken_file"],
        ("cpe_dict", 1, 1): ["bad_name"],
    }
    assert quarantined["cve_feed", 2, None].record == "{"


def test_duplicate_files_are_applied_once(warehouse):
    files = [
        feed(1, item("A", 1, match()), item(None, 1)),
        feed(2),
        make_document(3, None),
    ]
    apply_feeds(warehouse, *files, *files, options=WITHOUT_RANGES)
    assert read_sorted_rows(warehouse, APPLIED_FILES, "file_id", "record_count") == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    assert read_sorted_rows(warehouse, QUARANTINE, "file_id") == [(1,), (3,)]
    assert read_sorted_rows(warehouse, CPE_UPDATES, "cve_id") == [("A",)]


def test_ranges_are_updated_only_by_accepted_revisions(spark, warehouse):
    wide_item = item("A", 1, match(end_including="5"))
    narrow_item = item("B", 1, match(end_including="2"))
    apply_feeds(
        warehouse,
        feed(1, wide_item, narrow_item, item("C", 1, match(name("other", "1")))),
    )
    assert bag(warehouse.read(VULNERABLE_CPES)) == Counter(
        [slots(end="5"), slots("other", "1", "1")]
    )

    layout_before = warehouse.snapshot().layout(VULNERABLE_CPES)
    stale_feed = feed(2, item("A", 1))
    new_dictionary = make_dictionary_file(1, 3, entry(name()))
    apply_update(
        warehouse,
        frames.documents(spark, stale_feed),
        frames.documents(spark, new_dictionary),
    )
    assert warehouse.snapshot().layout(VULNERABLE_CPES) == layout_before

    apply_feeds(warehouse, feed(4, item("A", 2)))
    assert bag(warehouse.read(VULNERABLE_CPES)) == Counter(
        [slots(end="2"), slots("other", "1", "1")]
    )


def test_only_a_newer_complete_snapshot_replaces_the_dictionary(spark, warehouse):
    def apply_and_read_products(*files):
        apply_update(
            warehouse,
            dictionaries=frames.documents(spark, *files),
            options=WITHOUT_RANGES,
        )
        return [
            product
            for (product,) in read_sorted_rows(warehouse, CPE_DICTIONARY, "cpe_product")
        ]

    entries = [
        entry(name("tool", "1")),
        entry(name("tool", "2"), deprecated="True"),
        entry(name("linux_kernel", vendor="linux", part="o")),
        entry(name("gone"), successor=name("unseen"), deprecated="true"),
        entry(name("old"), successor=name("new")),
    ]
    assert apply_and_read_products(make_dictionary_file(1, 5, *entries)) == [
        "new",
        "tool",
    ]
    older = make_dictionary_file(2, 4, entry(name("older")))
    partial = make_dictionary_file(3, 6, entry(name("half")))
    assert apply_and_read_products(
        older, partial, make_dictionary_file(4, 6, cut=True)
    ) == ["new", "tool"]
    assert read_sorted_rows(warehouse, SOURCES, "total_updates") == [(3,)]
    assert apply_and_read_products(
        make_dictionary_file(5, 6, entry(name("straggler")))
    ) == ["new", "tool"]
    assert apply_and_read_products(make_dictionary_file(6, 7)) == []


def test_sources_table_tracks_latest_snapshot_etag_and_latest_attempt_time(
    spark, warehouse
):
    def apply_and_read_state(*attempts):
        apply_update(
            warehouse,
            attempts=frames.attempts(spark, *attempts),
            options=WITHOUT_RANGES,
        )
        return read_sorted_rows(warehouse, SOURCES, "etag", "last_update")

    assert apply_and_read_state((1, 200, "e1"), (3, 304, None), (4, 503, "junk")) == [
        ("e1", make_fetch(4)["fetched_at"])
    ]
    assert apply_and_read_state((5, 200, None)) == [("e1", make_fetch(5)["fetched_at"])]
    assert apply_and_read_state((2, 200, "late"), (1, 200, "e1")) == [
        ("late", make_fetch(5)["fetched_at"])
    ]


def test_update_interrupted_between_table_writes_commits_nothing(
    spark, warehouse, tmp_path
):
    apply_feeds(warehouse, feed(1, item("A", 1, match())), options=WITHOUT_RANGES)
    before = warehouse.snapshot()
    failing_warehouse = StoppingWarehouse(spark, warehouse.root.uri)
    with pytest.raises(InterruptedError):
        apply_feeds(
            failing_warehouse, feed(2, item("B", 1, match())), options=WITHOUT_RANGES
        )
    assert len(list(tmp_path.glob("warehouse/cves/*/_SUCCESS"))) == 2
    assert warehouse.snapshot() == before


def test_strict_mode_commits_only_cycles_before_the_first_invalid_record(warehouse):
    files = [
        feed(1, item("A", 1, match()), cycle_no=1),
        feed(2, item("B", 1, match()), cycle_no=2),
        feed(3, item("C", 1, match()), item("D", 1, match("short")), cycle_no=2),
        feed(4, item("E", 1, match()), cycle_no=3),
    ]
    with pytest.raises(
        FaultyCycleError, match="cycle 2 rolled back: file 3 .* record 1: bad_name"
    ):
        apply_feeds(
            warehouse, *files, options=UpdateOptions(strict=True, create_ranges=False)
        )
    assert (
        read_sorted_rows(warehouse, CVES, "cve_id")
        == read_sorted_rows(warehouse, CPE_UPDATES, "cve_id")
        == [("A",)]
    )
    assert read_sorted_rows(warehouse, STRICT_FAULTS, "file_id", "subject") == [
        (3, "D")
    ]

    apply_feeds(warehouse, *files, options=WITHOUT_RANGES)
    assert read_sorted_rows(warehouse, CPE_UPDATES, "cve_id") == [
        ("A",),
        ("B",),
        ("C",),
        ("E",),
    ]


def test_import_does_not_overwrite_existing_tables(warehouse, archives):
    import_stored_tables(warehouse, archives["empty"], (SOURCES,))
    with pytest.raises(ValueError, match="already has tables"):
        import_stored_tables(warehouse, archives["odd"])
