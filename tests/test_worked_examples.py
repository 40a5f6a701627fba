"""Test queries on small synthetic datasets against hand-computed results, covering tie-breaking and null handling."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from flawmap.queries.catalog import QUERIES
from tests.support.archives import write_archive
from tests.support.records import (
    DICTIONARY_URL,
    MODIFIED_URL,
    day,
    entry,
    format_feed_time,
    make_fetch,
    item,
    match,
    name,
    node,
    slots,
    yearly_url,
)
from tests.support.results import assert_same_rows, dicts

YEARLY_URL = yearly_url(2020)
NEW_YEAR = datetime(2003, 1, 1, tzinfo=UTC)


def fetch_time(fetch_id):
    return make_fetch(fetch_id)["fetched_at"]


def make_attempt(fetch_id, status=200, etag=None, url=MODIFIED_URL, **overrides):
    return {
        **make_fetch(fetch_id, url),
        "http_status": status,
        "etag": etag,
        **overrides,
    }


def make_source(url, etag=None, last_update=None):
    return {
        "url": url,
        "etag": etag,
        "last_update": last_update,
        "total_updates": 0,
        "source_type": "cve_feed",
    }


def make_stored_cve(cve_id, modified_day, *matches, published=day(0)):
    cpe_pairs = list({f"{vendor}:{product}" for vendor, product, *_ in matches})
    match_columns = (
        {"matches_json": json.dumps(matches), "cpe_pairs": cpe_pairs} if matches else {}
    )
    return {
        "cve_id": cve_id,
        "published": published,
        "last_modified": day(modified_day),
        **match_columns,
    }


def make_item_rows(*items):
    """Build CVE item rows with IDs from 1, each in its own fetch by default. The first row is duplicated."""
    rows = [
        {"item_id": item_id, **make_fetch(item_id), **row}
        for item_id, row in enumerate(items, 1)
    ]
    return rows + rows[:1]


def make_dictionary_rows(*entries):
    """Build CPE dictionary rows with IDs from 1, all in one snapshot by default. The first row is duplicated."""
    rows = [
        {"entry_id": entry_id, **make_fetch(1, DICTIONARY_URL), **row}
        for entry_id, row in enumerate(entries, 1)
    ]
    return rows + rows[:1]


def make_package_rows(*releases):
    """Build package rows with IDs from 1 from `(repo, product, version[, day])` tuples. The first row is duplicated."""
    columns = [
        "package_id",
        "repo",
        "package_name",
        "package_version",
        "cpe_vendor",
        "cpe_product",
        "listed_at",
    ]
    rows = [
        dict(
            zip(
                columns,
                (
                    package_id,
                    repo,
                    "package",
                    version,
                    "acme",
                    product,
                    day(sum(day_offsets)),
                ),
            )
        )
        for package_id, (repo, product, version, *day_offsets) in enumerate(releases, 1)
    ]
    return rows + rows[:1]


def key(product):
    return slots(product)[:8]


def deprecated_by(*targets, times=1):
    return {
        "cpe23_items": [
            {
                "cpe_name": "own",
                "deprecations": [{"deprecated_by": list(targets)}] * times,
            }
        ]
    }


# Maps each query name to its input tables, followed by the expected output rows.
EXAMPLES = {
    "feed_changed_snapshots": (
        {
            "stored_sources": [make_source(MODIFIED_URL, "a")],
            "fetch_log": [
                *(
                    make_attempt(1, 200, "a"),
                    make_attempt(2, 503, "b"),
                    make_attempt(3, 200, "b"),
                    make_attempt(3, 200, "b"),
                ),
                *(
                    make_attempt(4),
                    make_attempt(5, 200, "b"),
                    make_attempt(6, 200, "a"),
                    make_attempt(7, 200, "a", YEARLY_URL),
                ),
            ],
        },
        (3, MODIFIED_URL, fetch_time(3), "b", "a"),
        (4, MODIFIED_URL, fetch_time(4), None, "b"),
        (6, MODIFIED_URL, fetch_time(6), "a", "b"),
        (7, YEARLY_URL, fetch_time(7), "a", None),
    ),
    "source_freshness": (
        {
            "stored_sources": [
                make_source(MODIFIED_URL, "m", day(0) - timedelta(seconds=600)),
                make_source(DICTIONARY_URL, "d", day(-1) + timedelta(seconds=0.5)),
                make_source(yearly_url(2002), None, day(0) + timedelta(seconds=10)),
                make_source(yearly_url(2003), "never"),
                make_source(yearly_url(2001)),
            ],
            "fetch_log": [
                make_attempt(1, url=yearly_url(2024)),
                make_attempt(2, url=yearly_url(2025)),
            ],
        },
        (MODIFIED_URL, "m", 600, 0, True),
        (DICTIONARY_URL, "d", 86_399.5, 0.5, False),
        (yearly_url(2002), None, -10, 86_410, False),
        (yearly_url(2003), "never", None, 0, True),
        (yearly_url(2024), None, None, 0, True),
    ),
    "feed_poll_schedule": (
        {
            "stored_sources": [
                make_source(yearly_url(2002), None, NEW_YEAR - timedelta(days=1)),
                make_source(DICTIONARY_URL),
            ],
            "fetch_log": [
                make_attempt(
                    1,
                    503,
                    url=DICTIONARY_URL,
                    cycle_no=1,
                    fetched_at=NEW_YEAR - timedelta(seconds=601),
                ),
                make_attempt(
                    2, cycle_no=1, fetched_at=NEW_YEAR - timedelta(seconds=599.5)
                ),
                make_attempt(3, url="elsewhere", cycle_no=2, fetched_at=NEW_YEAR),
            ],
        },
        (1, MODIFIED_URL, 1, None),
        (1, DICTIONARY_URL, 2, None),
        (2, yearly_url(2002), 1, NEW_YEAR - timedelta(days=1)),
        (2, yearly_url(2003), 2, None),
    ),
    "feed_update_counts": (
        {
            "fetch_log": [
                make_attempt(1),
                make_attempt(2, 304, cycle_no=1),
                make_attempt(3),
                make_attempt(4, url=DICTIONARY_URL, cycle_no=3),
            ],
            "stored_cves": [make_stored_cve("A", 5)],
            "cve_items": make_item_rows(
                item("A", 6), item("B", 1, **make_fetch(1)), item("A", 6)
            ),
            "cpe_dict_items": make_dictionary_rows(
                *(entry(name("tool", version), fetch_id=4) for version in "12")
            ),
        },
        (1, MODIFIED_URL, 1, 2, True, True),
        (2, MODIFIED_URL, 1, 0, False, True),
        (3, MODIFIED_URL, 3, 0, False, False),
        (4, DICTIONARY_URL, 3, 1, True, False),
    ),
    "feed_union": (
        {
            "cve_items": make_item_rows(
                item("A", 1, cycle_no=2),
                item(None, 1, cycle_no=2, url=YEARLY_URL),
                item("A", 1, cycle_no=1),
                item("A", 1, url=yearly_url(2026)),
            )
        },
        (3, "A", 1, 10_000, 1),
        (2, None, 2, 2020, 2),
        (1, "A", 2, 10_000, 3),
    ),
    "feed_outages": (
        {
            "fetch_log": [
                make_attempt(1, 500),
                make_attempt(1, 500),
                make_attempt(2, url=YEARLY_URL),
                make_attempt(3, 404),
                make_attempt(4, 304),
                make_attempt(5, 503),
            ]
        },
        (1, MODIFIED_URL, fetch_time(1), 2, 404, fetch_time(4)),
        (5, MODIFIED_URL, fetch_time(5), 1, 503, None),
    ),
    "modified_feed_gaps": (
        {
            "cve_items": make_item_rows(
                *(
                    item(cve_id, modified_day, url=YEARLY_URL)
                    for cve_id, modified_day in (
                        ("A", 0),
                        ("B", 1),
                        ("C", 1),
                        ("D", -1),
                    )
                ),
                item("B", 1),
                item("C", 1, fetched_at=fetch_time(3)),
                item("A", 2),
            )
        },
        ("A", day(0), fetch_time(1), None, "missed"),
        ("B", day(1), fetch_time(2), fetch_time(5), "late"),
    ),
    "covering_end_version": (
        {
            "stored_cves": [
                make_stored_cve(
                    "A",
                    1,
                    slots(end="1.9"),
                    slots(end="1.10"),
                    slots(end="1.10.0", end_excluded=True),
                    slots(),
                ),
                make_stored_cve(
                    "B",
                    1,
                    slots(start="", end="9"),
                    slots("other", "0", "1"),
                    slots("other", "0", "1"),
                ),
            ]
        },
        (*key("tool"), "1.10.0", 5),
        (*key("other"), None, 2),
    ),
    "range_prune": (
        {
            "stored_cves": [
                make_stored_cve(
                    "B",
                    1,
                    slots(end="2", end_excluded=True),
                    slots(start="1"),
                    slots(start="1"),
                    slots(end="1"),
                ),
                make_stored_cve("A", 1, slots(start="1", end="2.0"), slots(start="1")),
                make_stored_cve("C", 1, slots(end="1"), published=day(-1)),
            ]
        },
        (*slots(end="2", end_excluded=True), "kept", 1, "B"),
        (*slots(start="1", end="2.0"), "kept", 1, "A"),
        (*slots(start="1"), "no_end", 2, "A"),
        (*slots(end="1"), "covered", 2, "C"),
    ),
    "cpe_dict_violations": (
        {
            "cpe_dict_items": make_dictionary_rows(
                deprecated_by(times=2),
                deprecated_by(),
                deprecated_by({"cpe_name": name()}, {"cpe_name": name()}),
                deprecated_by({"cpe_name": None, "child_elements": ["note"]}),
                deprecated_by({"cpe_name": None}),
                deprecated_by({"cpe_name": name()}),
                entry(None),
                entry("short", deprecated="True"),
                entry("short", deprecated="true"),
                {"cpe23_items": []},
            )
        },
        (1, 1, "own", "many_deprecations"),
        (2, 1, "own", "target_count"),
        (3, 1, "own", "target_count"),
        (4, 1, "own", "target_children"),
        (5, 1, "own", "missing_name"),
        (7, 1, None, "missing_name"),
        (8, 1, "short", "bad_name"),
    ),
    "cpe_dict_distinct": (
        {
            "cpe_dict_items": make_dictionary_rows(
                entry(name("a", "1")),
                entry(name("b"), name("a", "2")),
                entry(name("c", part="o")),
            )
        },
        (1, *key("a"), 2),
    ),
    "cpe_dict_snapshot_diff": (
        {
            "cpe_dict_items": make_dictionary_rows(
                entry(name("a", "1")),
                entry(name("a", "2"), fetch_id=2),
                entry("short", fetch_id=3),
            )
        },
        (1, *key("a"), "added"),
        (3, *key("a"), "removed"),
    ),
    "match_drop_report": (
        {
            "cve_items": make_item_rows(
                item(
                    "A",
                    1,
                    match(),
                    match(),
                    match(name(version="-"), False),
                    match(name(version="-", part="h")),
                ),
                item(
                    "B",
                    1,
                    nodes=[
                        node(match(), operator="or", children=[node(match())]),
                        node(match(name(part="o"))),
                    ],
                ),
                item(None, 1, match(), assigner="desk"),
            )
        },
        (None, "usable", 2, 1),
        (None, "not_vulnerable", 1, 1),
        (None, "no_version", 1, 1),
        (None, "not_or", 1, 1),
        (None, "nested", 1, 1),
        (None, "other_platform", 1, 1),
        ("desk", "invalid_item", 1, 0),
    ),
    "cve_revision_history": (
        {
            "stored_cves": [make_stored_cve("A", 2, slots(), slots())],
            "cve_items": make_item_rows(
                item("A", 4),
                item("A", 3),
                item("A", 4, match()),
                item("A", 5, match()),
                item("B", 1),
            ),
        },
        ("A", 1, day(2), day(4), None, 2),
        ("A", 2, day(4), day(5), 1, 0),
        ("A", 3, day(5), None, 4, 1),
        ("B", 1, day(1), None, 5, 0),
    ),
    "cve_product_changes": (
        {
            "stored_cves": [make_stored_cve("A", 1, slots(), slots(), slots("gone"))],
            "cve_items": make_item_rows(
                item("A", 2, match(), match(name("a\\:b"))),
                item("A", 3, match(name("a\\:b")), match()),
                item("A", 4, match(name("a\\:b")), match(end_including="2")),
            ),
        },
        (1, "acme", "gone", "A", "removed"),
        (1, "acme", "a\\:b", "A", "added"),
        (3, "acme", "tool", "A", "changed"),
    ),
    "conflicting_revisions": (
        {
            "stored_cves": [
                make_stored_cve("A", 1, slots()),
                make_stored_cve("B", 1, slots(), slots()),
            ],
            "cve_items": make_item_rows(
                *(
                    item("A", 1),
                    item("A", 1, match()),
                    item("B", 1, match(), summary="other"),
                ),
                *(item("B", 2, match()), item("B", 2, match(end_excluding="1"))),
            ),
        },
        ("A", day(1), 3, 2, True),
        ("B", day(2), 2, 2, False),
    ),
    "time_to_first_match": (
        {
            "cve_items": make_item_rows(
                item("A", 0, assigner="desk"),
                item("A", 2, match()),
                item("A", 1, match()),
                item("B", -1, match(), assigner="desk"),
                item("C", 1),
                item("OLD", 1, match(), published_date=format_feed_time(day(-1))),
            )
        },
        ("desk", 2, 2, 720, 1440),
        (None, 1, 0, None, None),
    ),
    "unmatched_cve_backlog": (
        {
            "stored_cves": [make_stored_cve("A", 0), make_stored_cve("B", 0, slots())],
            "cve_items": make_item_rows(
                item("C", 1),
                item("B", 1),
                item("A", 1, fetched_at=day(2)),
                item("A", 2, match(), fetched_at=day(2)),
            ),
        },
        (day(0).date(), 3, 3, 2),
        (day(1).date(), 3, 3, 0),
        (day(2).date(), 3, 2, 1),
    ),
    "nested_configuration_eval": (
        {
            "package_versions": make_package_rows(
                ("both", "tool", "1"),
                ("both", "lib", "5"),
                ("one", "tool", "3"),
                ("none", "lib", None),
            ),
            "cve_items": make_item_rows(
                item("PLAIN", 1, match(end_excluding="3")),
                item("PLAIN", 1, match()),
                item(
                    "AND",
                    1,
                    nodes=[
                        node(
                            match(),
                            operator="AND",
                            children=[node(match(name("lib", "-"), False))],
                        )
                    ],
                ),
                item("NOT", 1, nodes=[node(match(name("lib")), negate=True)]),
                item("BARE", 1, nodes=[node(operator="AND")]),
            ),
        },
        ("PLAIN", 1, 0),
        ("AND", 1, 1),
        ("NOT", 2, 2),
        ("BARE", 0, 0),
    ),
    "package_cve_counts": (
        {
            "package_versions": make_package_rows(
                ("r", "tool", "1.0"),
                ("r", "tool", "2"),
                ("r", "tool", "3"),
                ("r", "tool", None),
            ),
            "stored_cves": [
                make_stored_cve(
                    "A", 1, slots(end="2"), slots(end="1", target_sw="android")
                ),
                make_stored_cve(
                    "B", 1, slots(end="2", end_excluded=True), slots(start="3")
                ),
            ],
        },
        (1, 2, "B"),
        (2, 1, "A"),
        (3, 0, None),
    ),
    "repo_exposure_summary": (
        {
            "package_versions": make_package_rows(
                ("r", "tool", "1"),
                ("r", "tool", "3"),
                ("r", None, "1"),
                ("blind", "tool", None),
            ),
            "stored_cves": [
                make_stored_cve("A", 1, slots(end="2")),
                make_stored_cve("B", 1, slots(end="1")),
            ],
        },
        ("r", 3, 2, 1, 0.5, 2),
        ("blind", 1, 0, 0, None, 0),
    ),
    "package_upgrade_targets": (
        {
            "package_versions": make_package_rows(
                *(
                    (repo, "tool", version)
                    for repo, version in zip("rrstr", ("2", "1", "10.0", "10", "20"))
                )
            ),
            "stored_cves": [
                make_stored_cve(
                    "A", 1, slots(start="2", end="9"), slots(start="20", end="20")
                )
            ],
        },
        (1, "10", 2),
        (5, None, 0),
    ),
    "repo_fix_timeline": (
        {
            "package_versions": make_package_rows(
                *(
                    ("r", "tool", "1", 1),
                    ("r", "tool", "9", 1),
                    ("r", "tool", "2", 2),
                    ("r", "tool", "5.0", 3),
                ),
                *(
                    ("r", "tool", "4", 3),
                    ("r", "tool", "3", 7),
                    ("late", "tool", "1", 5),
                    ("late", "tool", "4", 4),
                ),
            ),
            "stored_cves": [
                make_stored_cve("A", 1, slots(end="1"), slots(start="3", end="3")),
                make_stored_cve("B", 1, slots(start="1")),
            ],
        },
        ("r", "acme", "tool", "A", day(1), day(3), "5.0", 2 * 86_400),
        ("late", "acme", "tool", "A", day(5), None, None, None),
    ),
    "products_missing_from_dictionary": (
        {
            "stored_cves": [
                make_stored_cve("A", 1, slots(), slots(end="1")),
                make_stored_cve("B", 3, slots()),
            ]
        },
        ("acme", "tool", 2, day(3), False),
    ),
    "top_products_by_year": (
        {
            "stored_cves": [
                make_stored_cve("A", 1, slots("b"), slots("b"), slots("a")),
                make_stored_cve("B", 1, slots("b"), published=day(31)),
            ]
        },
        (2024, 1, "acme", "a", 1, 0),
        (2024, 2, "acme", "b", 1, 0),
        (2025, 1, "acme", "b", 1, 1),
    ),
    "product_cve_rollup": (
        {
            "stored_cves": [
                make_stored_cve("A", 1, slots("b"), slots("b"), slots("a")),
                make_stored_cve("NONE", 1),
            ]
        },
        ("year", "acme", "a", 2024, 1, 1),
        ("year", "acme", "b", 2024, 1, 2),
        ("product", "acme", "a", None, 1, 1),
        ("product", "acme", "b", None, 1, 2),
        ("vendor", "acme", None, None, 1, 3),
        ("total", None, None, None, 1, 3),
    ),
    "pending_snapshot_admission": (
        {
            "cpe_dict_items": make_dictionary_rows(
                *(entry(name(f"p{n // 3}", str(n))) for n in range(600))
            ),
            "pending_dict_items": make_dictionary_rows(
                *(
                    entry(name(f"p{n}"), **make_fetch(2, DICTIONARY_URL))
                    for n in range(200)
                )
            ),
        },
        (
            "cpe_dict",
            2,
            DICTIONARY_URL,
            fetch_time(2),
            200,
            200,
            0,
            0,
            200,
            0,
            "pass",
            None,
        ),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future of each selected example's rows. Uses a thread pool since Spark planning dominates runtime."""

    def run_example(example, archive_dir):
        return dicts(
            QUERIES[example](spark, write_archive(archive_dir, **EXAMPLES[example][0]))
        )

    selected_examples = [
        test.callspec.params["example"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            example: pool.submit(run_example, example, tmp_path_factory.mktemp(example))
            for example in selected_examples
        }


@pytest.mark.parametrize("example", EXAMPLES)
def test_query_returns_expected_rows(results, example):
    assert_same_rows(results[example].result(), EXAMPLES[example][1:])
