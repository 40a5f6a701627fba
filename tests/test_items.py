import json

from pyspark.sql.functions import from_json

from flawmap.columns import RANGE_COLUMNS
from flawmap.functions.entries import entries_from_json, entries_to_json
from flawmap.operators.items import (
    validate_items,
    extract_match_ranges,
    explode_usable_matches,
    filter_valid_items,
    with_entries,
)
from flawmap.operators.screening import faults, validate_cve_items
from flawmap.sources.archive import SCHEMAS
from tests.support import frames
from tests.support.records import item, match, name, node, slots
from tests.support.results import dicts


def test_extracts_version_ranges_from_matches(spark):
    cases = [
        (match(), (None, None, False, False)),
        (match(start_including="1", end_excluding="2"), ("1", "2", False, True)),
        (
            match(name(update="rc1"), start_excluding="1", end_including="2"),
            ("1", "2", True, False),
        ),
        (match(end_excluding="2", end_including="3"), (None, "3", False, True)),
        (match(end_including=""), (None, "", False, False)),
        *(
            (match(name(version="1.0", update=update)), ("1.0", "1.0", False, False))
            for update in ("*", "-", "")
        ),
        (match(name(version="1.0", update="rc1")), ("1.0rc1", "1.0rc1", False, False)),
        (match(name(version="1.0", update="2")), ("1.0-2", "1.0-2", False, False)),
        (match(name(version="", update="٣")), ("-٣", "-٣", False, False)),
        (match(name(version="-"), end_excluding="2"), (None, None, False, False)),
    ]
    ranges_df = extract_match_ranges(
        frames.items(spark, item("A", 1, *(raw_match for raw_match, _ in cases)))
    )
    assert [
        tuple(row)
        for row in ranges_df.orderBy("match_pos").select(*RANGE_COLUMNS).collect()
    ] == [expected for _, expected in cases]


def test_only_applications_and_allowlisted_operating_systems_are_usable(spark):
    cpe_prefixes = [
        "a:acme:tool",
        "o:linux:kernel",
        "o:linux:linux_kernel",
        "o:xen:xen",
        "o:linux:xen",
        "h:xen:xen",
        "A:x:y",
    ]
    matches = [match(f"cpe:2.3:{prefix}:*:*:*:*:*:*:*:*") for prefix in cpe_prefixes]
    items_df = frames.items(
        spark, item("A", 1, *matches, match(vulnerable=False), match(name(version="-")))
    )
    assert sorted(
        row.match_pos for row in explode_usable_matches(items_df).collect()
    ) == [0, 1, 2, 3]
    assert sorted(
        row.match_pos
        for row in explode_usable_matches(items_df, ("linux:xen",)).collect()
    ) == [0, 4]
    assert [
        row.match_pos for row in explode_usable_matches(items_df, ()).collect()
    ] == [0]


def test_validation_reports_errors_and_ignores_matches_in_skipped_nodes(spark):
    malformed = match("cpe:2.3:a:v:p")
    cases = [
        (item("A", 1, nodes=[]), []),
        (
            item(
                "A",
                1,
                nodes=[
                    node(malformed, operator="AND"),
                    node(children=[node(malformed)]),
                ],
            ),
            [],
        ),
        (item(None, 1, nodes=None), ["missing_id", "missing_nodes"]),
        (
            item(
                "A",
                1,
                published_date="2023-02-29T00:00Z",
                last_modified_date="2024-01-01",
            ),
            ["bad_date"] * 2,
        ),
        (item("A", 1, nodes=[None, node(operator=None)]), ["missing_operator"] * 2),
        (item("A", 1, None, match("x", vulnerable=None)), ["missing_key"] * 2),
        (item("A", 1, match("x", vulnerable=False)), ["bad_name"]),
        (
            item("A", 1, match(name(version="1"), end_including="")),
            ["pinned_with_bounds"],
        ),
    ]
    validated_df = validate_items(
        frames.items(spark, *(record for record, _ in cases))
    ).orderBy("item_id")
    assert [row.faults for row in validated_df.select("faults").collect()] == [
        expected for _, expected in cases
    ]


def test_deduplicates_matches_but_keeps_equal_entries_from_distinct_matches(spark):
    pinned_match = match(name(version="1"))
    range_match = match(start_including="1", end_including="1")
    nodes = [
        node(pinned_match, range_match),
        {"node_operator": "OR"},
        node(pinned_match, negate=True),
    ]
    items_df = frames.items(spark, item("A", 1, nodes=nodes), item("B", 1))
    with_matches, without_matches = dicts(
        with_entries(filter_valid_items(items_df)).orderBy("item_id")
    )
    assert [tuple(entry.values()) for entry in with_matches["matches"]] == [
        slots(start="1", end="1")
    ] * 2
    assert with_matches["cpe_pairs"] == ["acme:tool"]
    assert without_matches["matches"] is None and without_matches["cpe_pairs"] is None


def test_entries_json_is_compact_sorted_and_round_trips(spark):
    entries = [
        slots('q"\\]', "é\t]", "]", True),
        slots("\U0001f600"),
        slots("～", end=""),
        slots("～", end=""),
    ]
    json_df = frames.make_cves_df(spark, ("A", 1, *entries)).select(
        entries_to_json("matches").alias("text")
    )
    json_text, parsed_entries = json_df.select(
        "text", entries_from_json("text")
    ).first()
    serialized_entries = sorted(
        json.dumps(entry, separators=(",", ":"), ensure_ascii=False)
        for entry in entries
    )
    assert json_text == f"[{','.join(serialized_entries)}]"
    assert [list(entry) for entry in parsed_entries] == json.loads(json_text)


def test_quarantined_item_round_trips_losslessly(spark):
    items_df = frames.items(
        spark,
        item(
            "A",
            1,
            match(None, None, end_including="2"),
            summary='a "b"\n',
            severity="LOW",
        ),
    )
    restored_df = faults(validate_cve_items(items_df)).select(
        from_json("record", SCHEMAS["cve_items"]).alias("item")
    )
    assert dicts(restored_df.select("item.*")) == dicts(items_df)
