"""Tests for the feed and dictionary readers. All documents are synthetic, and some are deliberately corrupted."""

import gzip
import io
import json
from contextlib import suppress

import pytest

from flawmap.functions.feeds import CPE_DICT, CVE_FEED
from flawmap.operators.screening import validate_feed_files
from flawmap.sources import downloads
from flawmap.sources.cpe_xml import open_dictionaries, read_dictionary_entries
from flawmap.sources.cve_json import open_feeds, read_feed_items
from flawmap.sources.downloads import split_download
from flawmap.sources.landing import LandingZone
from flawmap.sources.packed import CORRUPT_FILE_ERRORS
from tests.support import frames
from tests.support.records import (
    DICTIONARY_URL,
    make_dictionary_body,
    make_document,
    entry,
    make_feed_body,
    item,
    match,
    name,
    node,
)
from tests.support.results import bag, dicts


def files(spark, *bodies):
    return frames.documents(
        spark, *(make_document(file_id, body) for file_id, body in enumerate(bodies, 1))
    )


def filter_intact_bodies(spark, parse_files, *bodies):
    parsed_df = parse_files(files(spark, *bodies))
    return [
        bodies[row.file_id - 1]
        for row in parsed_df.where("intact")
        .select("file_id")
        .orderBy("file_id")
        .collect()
    ]


def test_intact_feed_requires_single_complete_json_object_with_item_array(spark):
    valid = make_feed_body(item("A", 1, match()), item("B", 1))
    intact = [
        valid,
        f"\n {valid}\n",
        '{"CVE_Items": []}',
        '{"CVE_Items": [null, 1], "_corrupt_record": "x"}',
    ]
    truncated = [valid[:length] for length in range(len(valid))]
    wrong_schema = [
        None,
        "null",
        "{}",
        "[]",
        f"[{valid}]",
        '{"CVE_Items": null}',
        '{"CVE_Items": {}}',
        '{"cve_items": []}',
    ]
    malformed = [
        "{'CVE_Items': []}",
        '{"CVE_Items": [], "x": NaN}',
        '{"CVE_Items": [{},]}',
        '{"CVE_Items": ""}',
    ]
    trailing = [valid + suffix for suffix in (valid, f",{valid}", "}", "]}", "x", ",")]
    trailing += [
        valid + suffix
        for suffix in ('],"x":[1', '],"closed":true}', ",{}]}", f'],"parts":[{valid}')
    ]
    assert (
        filter_intact_bodies(
            spark, open_feeds, *intact, *truncated, *wrong_schema, *malformed, *trailing
        )
        == intact
    )


def test_feed_item_round_trips(spark):
    nodes = [
        node(
            match(start_excluding="1"),
            operator="AND",
            negate=True,
            children=[node(match(name("é\\:x")))],
        )
    ]
    record = item(
        "A",
        1,
        nodes=nodes,
        summary='a "b"\n\U0001f600',
        assigner="desk",
        severity="LOW",
    )
    items_df = read_feed_items(files(spark, make_feed_body(record, indent=2)))
    assert dicts(items_df.select(*record)) == dicts(
        frames.items(spark, record).select(*record)
    )


def test_type_mismatch_invalidates_only_the_affected_item(spark):
    non_array_item = item("C", 1, nodes=[{"node_operator": "OR", "cpe_match": 7}])
    body = make_feed_body(
        item("A", 1, match(vulnerable="yes")), item("B", 1, match()), non_array_item
    )
    validated_df = validate_feed_files(files(spark, body)).orderBy("record_pos")
    assert [row.reasons for row in validated_df.collect()] == [
        ["missing_nodes"],
        [],
        ["missing_nodes"],
    ]


def test_intact_dictionary_requires_well_formed_xml_with_expected_root(spark):
    valid = make_dictionary_body(
        entry(name(), successor=name("new")), entry(name("b"))
    ).strip()
    prologs = [
        "\ufeff",
        "<!-- c -->\n",
        "<!DOCTYPE cpe-list>",
        '<?xml version="1.0"?><?style x?>',
    ]
    intact = [
        valid,
        f"{valid}\n<!-- end -->\n",
        '<d:cpe-list xmlns:d="u"/>',
        *(f"{prolog}<cpe-list/>" for prolog in prologs),
    ]
    truncated = [valid[:length] for length in range(len(valid))]
    unsupported = [
        None,
        "<html><cpe-item/></html>",
        "<a><cpe-list/></a>",
        "x<cpe-list/>",
        f" {valid}",
    ]
    malformed = [
        f"<cpe-list>{inner}</cpe-list>"
        for inner in ("&", "&x;", "<a></b>", "<a b=1/>", '<a b="" b=""/>')
    ]
    trailing = [
        valid + suffix
        for suffix in (
            "x",
            "<a/>",
            "<cpe-list/>",
            "</file>",
            "<closed>true</closed>",
            valid,
        )
    ]
    entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(12)
    )
    nested_entities, xml_bomb = (
        f'<!DOCTYPE a [<!ENTITY e0 "z">{entities}]><cpe-list>&e{n};</cpe-list>'
        for n in (2, 12)
    )
    deeply_nested = (
        f"<cpe-list><cpe-item>{'<a>' * 3000}{'</a>' * 3000}</cpe-item></cpe-list>"
    )
    intact += [
        nested_entities,
        deeply_nested,
        '<?xml-stylesheet href="a"?><!DOCTYPE cpe-list><cpe-list/>',
    ]
    unsupported += [
        "<CPE-LIST/>",
        xml_bomb,
        '<!DOCTYPE a [<!ENTITY x SYSTEM "other.xml">]><cpe-list>&x;</cpe-list>',
    ]
    malformed += [
        "<?xml junk?><cpe-list/>",
        "<cpe-list><unbound:cpe-item/></cpe-list>",
        "<cpe-list>\0</cpe-list>",
    ]
    bodies = [*intact, *truncated, *unsupported, *malformed, *trailing]
    assert filter_intact_bodies(spark, open_dictionaries, *bodies) == intact

    def try_split(body):
        with suppress(*CORRUPT_FILE_ERRORS):
            return split(body or "", CPE_DICT)

    assert list(filter(try_split, bodies)) == intact
    assert not try_split('<?xml version="1.0" encoding="unheard-of"?><cpe-list/>')


def test_ignores_commented_out_entities_and_namespaced_name_attributes(spark):
    body = """<!DOCTYPE cpe-list [<!-- <!ENTITY a "old"> --><!ENTITY a "new">]><cpe-list xmlns:m="u">
        <cpe-item name="&a;"/><cpe-item name="a&#10;" m:name="b"/><m:cpe-item m:name="b"/></cpe-list>"""
    for parts in ([body], split(body, CPE_DICT, part_size=2)):
        entries_df = read_dictionary_entries(files(spark, *parts)).orderBy(
            "file_id", "entry_pos"
        )
        assert [row.legacy_name for row in entries_df.collect()] == ["new", "a\n", None]


def test_reads_only_direct_children_of_root_and_preserves_attribute_values(spark):
    body = """<cpe-list><generator><cpe-item name="nested"/></generator><!-- <cpe-item name="comment"/> -->
        <cpe-item name=" a&amp;&#233; " deprecated=""><cpe23-item/></cpe-item><cpe-item/></cpe-list>"""
    entries_df = read_dictionary_entries(files(spark, body)).orderBy("entry_pos")
    rows = entries_df.selectExpr(
        "legacy_name", "deprecated", "array_size(cpe23_items)"
    ).collect()
    assert [tuple(row) for row in rows] == [(" a&é ", "", 1), (None, None, None)]


def test_declared_entities_are_expanded_and_names_are_case_sensitive(spark):
    body = """<!DOCTYPE cpe-list [<!ENTITY v 'ac"me&#33;'> <!ENTITY more "<cpe-item name='marked'/>">]>
        <cpe-list><cpe-item name="&v; NAME=x"/><CPE-ITEM name="loud"></CPE-ITEM>
        <cpe-item NAME="loud"/>&more;</cpe-list>"""
    entries_df = read_dictionary_entries(files(spark, body)).orderBy("entry_pos")
    assert [row.legacy_name for row in entries_df.collect()] == [
        'ac"me! NAME=x',
        None,
        "marked",
    ]


def test_landing_zone_round_trips_documents_without_duplicates(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing zone 100%"))
    feeds = frames.documents(
        spark,
        make_document(1, "é\n\U0001f600"),
        make_document(-2, ""),
        make_document(3, "x", url="odd url"),
    )
    dictionaries = frames.documents(
        spark, make_document(1, "<cpe-list/>", 9, DICTIONARY_URL)
    )
    landing.deliver(feeds.union(feeds), CVE_FEED)
    landing.deliver(dictionaries, CPE_DICT)
    assert bag(landing.documents(CVE_FEED)) == bag(feeds)
    assert bag(landing.documents(CPE_DICT)) == bag(dictionaries)


def test_corrupt_gzip_file_is_read_with_null_body(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    landing.deliver(files(spark, *[make_feed_body(item("A", 1))] * 4), CVE_FEED)
    truncated_file, plain_text_file, non_utf8_file, _ = sorted(
        tmp_path.glob("files/*/*.gz")
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-4])
    plain_text_file.write_text("Back soon")
    non_utf8_file.write_bytes(gzip.compress(b"\xff"))
    assert sorted(
        row.body is None for row in landing.documents(CVE_FEED).collect()
    ) == [0, 1, 1, 1]


def split(text, source_type, part_size=7):
    return [
        part.decode()
        for part in split_download(
            io.BytesIO(gzip.compress(text.encode())), source_type, part_size
        )
    ]


@pytest.mark.parametrize(
    "source_type, body, read, column",
    [
        (
            CVE_FEED,
            make_feed_body(*(item("é", n, match(name(str(n)))) for n in range(500))),
            read_feed_items,
            "nodes",
        ),
        (
            CPE_DICT,
            make_dictionary_body(
                *(entry(name(f"é&{n}"), successor=name()) for n in range(500))
            ),
            read_dictionary_entries,
            "cpe23_items",
        ),
    ],
    ids=[CVE_FEED, CPE_DICT],
)
def test_split_download_preserves_records_and_rejects_corrupt_input(
    spark, source_type, body, read, column
):
    parts = split(body, source_type)
    assert len(parts) == 72
    assert dicts(read(files(spark, *parts)).select(column)) == dicts(
        read(files(spark, body)).select(column)
    )
    for corrupt_body in (body[:-12], "<html/>", "[]", ""):
        with pytest.raises(CORRUPT_FILE_ERRORS):
            split(corrupt_body, source_type)


def test_feed_parsing_is_independent_of_read_buffer_size(monkeypatch):
    items = [
        -1.5e30,
        'é\\"\U0001f600' * 9,
        None,
        {"CVE_Items": [True, {}]},
        12345678901234567890123,
    ]
    body = json.dumps({"before": items, "CVE_Items": items, "after": 1.5}, indent=1)
    for buffer_size in range(1, 40):
        monkeypatch.setattr(downloads, "_READ_CHARACTERS", buffer_size)
        assert [json.loads(part)["CVE_Items"] for part in split(body, CVE_FEED, 3)] == [
            items[:3],
            items[3:],
        ]
    assert split('{"CVE_Items": []}', CVE_FEED) == ['{"CVE_Items":[]}']
    malformed = [
        '{"CVE_Items": [1,]}',
        '{"CVE_Items": [NaN]}',
        '{"CVE_Items": {}}',
        '{1: 2, "CVE_Items": []}',
    ]
    for corrupt_body in (
        *malformed,
        f"{body}x",
        *(body[:length] for length in range(len(body))),
    ):
        with pytest.raises(CORRUPT_FILE_ERRORS):
            split(corrupt_body, CVE_FEED)
