"""Builders for CVE items, dictionary entries and their documents. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

START = datetime(2024, 12, 1, tzinfo=UTC)
MODIFIED_URL = "https://feeds.example/cve/cve-modified.json.gz"
DICTIONARY_URL = "https://feeds.example/cpe/cpe-dictionary.xml.gz"

_FEED_KEYS = {
    "node_operator": "operator",
    "cpe23_uri": "cpe23Uri",
    "version_start_including": "versionStartIncluding",
    "version_start_excluding": "versionStartExcluding",
    "version_end_including": "versionEndIncluding",
    "version_end_excluding": "versionEndExcluding",
}


def yearly_url(year):
    return f"https://feeds.example/cve/cve-{year}.json.gz"


def day(offset):
    return START + timedelta(days=offset)


def format_feed_time(timestamp):
    return timestamp.strftime("%Y-%m-%dT%H:%MZ")


def name(
    product="tool", version="*", update="*", vendor="acme", part="a", target_sw="*"
):
    return f"cpe:2.3:{part}:{vendor}:{product}:{version}:{update}:*:*:*:{target_sw}:*:*"


def match(uri=None, vulnerable=True, **bounds):
    """Build a raw CPE match. Pass version bounds without their `version_` prefix."""
    version_bounds = {f"version_{bound}": value for bound, value in bounds.items()}
    return {"vulnerable": vulnerable, "cpe23_uri": uri or name(), **version_bounds}


def node(*matches, operator="OR", negate=None, children=None):
    return {
        "node_operator": operator,
        "negate": negate,
        "cpe_match": list(matches),
        "children": children,
    }


def make_fetch(fetch_id, url=MODIFIED_URL, cycle_no=None):
    fetched_at = START + timedelta(minutes=10 * fetch_id)
    return {
        "fetch_id": fetch_id,
        "cycle_no": cycle_no or fetch_id,
        "url": url,
        "fetched_at": fetched_at,
    }


def item(cve_id, modified_day, *matches, **columns):
    """Build a CVE item with all its matches in a single OR node."""
    dates = {
        "published_date": format_feed_time(START),
        "last_modified_date": format_feed_time(day(modified_day)),
    }
    return {"cve_id": cve_id, **dates, "nodes": [node(*matches)], **columns}


def entry(cpe_name, successor=None, deprecated=None, **columns):
    """Build a dictionary entry, with a `deprecated_by` redirect if `successor` is given."""
    deprecations = successor and [{"deprecated_by": [{"cpe_name": successor}]}]
    return {
        "deprecated": deprecated,
        "cpe23_items": [{"cpe_name": cpe_name, "deprecations": deprecations}],
        **columns,
    }


def slots(
    product="tool",
    start=None,
    end=None,
    start_excluded=False,
    end_excluded=False,
    vendor="acme",
    target_sw="*",
):
    """Build a CVE match entry as a 12-field tuple."""
    return (
        vendor,
        product,
        "*",
        "*",
        "*",
        target_sw,
        "*",
        "*",
        start,
        end,
        start_excluded,
        end_excluded,
    )


def _with_feed_keys(value):
    if isinstance(value, dict):
        return {
            _FEED_KEYS.get(key, key): _with_feed_keys(child)
            for key, child in value.items()
        }
    return (
        [_with_feed_keys(child) for child in value]
        if isinstance(value, list)
        else value
    )


def make_feed_body(*items, **json_options):
    records = [
        record
        and {
            "cve": {
                "CVE_data_meta": {
                    "ID": record["cve_id"],
                    "ASSIGNER": record.get("assigner"),
                },
                "description": {
                    "description_data": [{"lang": "en", "value": record.get("summary")}]
                },
            },
            "configurations": {"nodes": _with_feed_keys(record["nodes"])},
            "impact": {
                "baseMetricV3": {"cvssV3": {"baseSeverity": record.get("severity")}}
            },
            "publishedDate": record["published_date"],
            "lastModifiedDate": record["last_modified_date"],
        }
        for record in items
    ]
    return json.dumps({"CVE_data_type": "CVE", "CVE_Items": records}, **json_options)


def _xml_element(tag, children=(), **attributes):
    attributes_xml = "".join(
        f" {key}={quoteattr(value)}"
        for key, value in attributes.items()
        if value is not None
    )
    return f"<{tag}{attributes_xml}>{''.join(children)}</{tag}>"


def _get_children(parent, key):
    return [child or {} for child in parent.get(key) or []]


def _cpe23_element(cpe23):
    def render_target(target):
        children = [_xml_element(tag) for tag in target.get("child_elements") or []]
        return _xml_element("x:deprecated-by", children, name=target.get("cpe_name"))

    deprecations = [
        _xml_element(
            "x:deprecation",
            map(render_target, _get_children(deprecation, "deprecated_by")),
        )
        for deprecation in _get_children(cpe23, "deprecations")
    ]
    return _xml_element("x:cpe23-item", deprecations, name=cpe23.get("cpe_name"))


def make_dictionary_body(*entries):
    elements = [
        _xml_element(
            "cpe-item",
            [
                _xml_element("title", escape(record.get("title") or "")),
                *map(_cpe23_element, _get_children(record, "cpe23_items")),
            ],
            name=record.get("legacy_name"),
            deprecated=record["deprecated"],
        )
        for record in entries
    ]
    root = '<cpe-list xmlns="http://names.example/list" xmlns:x="http://names.example/extension">'
    return "\n".join(
        [
            '<?xml version="1.0" encoding="UTF-8"?>',
            root,
            "<generator/>",
            *elements,
            "</cpe-list>\n",
        ]
    )


def make_document(file_id, body, fetch_id=None, url=MODIFIED_URL, cycle_no=None):
    """Build a row for a file table. By default, each file gets its own fetch and cycle."""
    return {
        "file_id": file_id,
        **make_fetch(fetch_id or file_id, url, cycle_no),
        "body": body,
    }
