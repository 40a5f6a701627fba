"""Tests the XML queries, which have no SQL equivalent, against a plain Python reference implementation."""

import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest

from flawmap.queries.catalog import with_definitions
from tests.support.results import assert_same_rows, run_sql, read_distinct_rows


def sql(folder, statement):
    return run_sql(folder, with_definitions(statement))


def read_dictionary_files(folder):
    """Yield each dictionary file with its parsed `entries`, which is None for a malformed file."""
    for file in read_distinct_rows(folder, "cpe_dict_files"):
        try:
            root = ElementTree.fromstring(file["body"] or "")
        except ElementTree.ParseError:
            root = ElementTree.Element("broken")
        yield {
            **file,
            "entries": (
                root.findall("{*}cpe-item")
                if root.tag.split("}")[-1] == "cpe-list"
                else None
            ),
        }


def product_key(entry):
    """Return the application product key for an entry, or None if it has none."""
    name_elements = entry.findall("{*}cpe23-item")[:1]
    if not name_elements or entry.get("deprecated") == "true":
        return None
    if deprecations := name_elements[0].findall("{*}deprecation"):
        name_elements = deprecations[0].findall("{*}deprecated-by")
        if (len(deprecations), [len(target) for target in name_elements]) != (1, [0]):
            return None
    fields = re.findall(
        r":((?:[^:\\]|\\.)*)", ":" + name_elements[0].get("name", ""), re.DOTALL
    )
    return (
        (*fields[3:5], *fields[7:]) if len(fields) == 13 and fields[2] == "a" else None
    )


def complete_snapshots(folder):
    """Map `(fetch_id, url)` to product keys for each snapshot with no malformed files."""
    snapshots = defaultdict(list)
    for file in read_dictionary_files(folder):
        snapshots[file["fetch_id"], file["url"]].append(file["entries"])
    return {
        snapshot: {product_key(entry) for entries in files for entry in entries}
        - {None}
        for snapshot, files in snapshots.items()
        if None not in files
    }


def scanned_entries(folder):
    for file in read_dictionary_files(folder):
        for entry in file["entries"] or []:
            names = entry.findall("{*}cpe23-item")
            deprecations = names[0].findall("{*}deprecation") if names else []
            targets = (
                deprecations[0].findall("{*}deprecated-by") if deprecations else []
            )
            cpe_name, successor = (
                elements[0].get("name") if elements else None
                for elements in (names, targets)
            )
            attributes = entry.get("name"), entry.get("deprecated")
            yield file["file_id"], *attributes, len(names), cpe_name, len(
                deprecations
            ), successor


def dictionary(folder):
    snapshots = complete_snapshots(folder)
    stored_keys = {
        tuple(row.values()) for row in read_distinct_rows(folder, "stored_dictionary")
    }
    return snapshots[max(snapshots)] if snapshots else stored_keys


def integrity(folder):
    snapshots = defaultdict(dict)
    for file in read_dictionary_files(folder):
        snapshots["cpe_dict", file["fetch_id"]][file["file_id"]] = file["entries"]
    for file in sql(folder, "SELECT fetch_id, file_id, records FROM feed_files"):
        snapshots["cve_feed", file["fetch_id"]][file["file_id"]] = file["records"]
    for snapshot, files in snapshots.items():
        broken_ids = [file_id for file_id, records in files.items() if records is None]
        yield *snapshot, len(files), len(broken_ids), min(
            broken_ids, default=None
        ), sum(map(len, filter(None, files.values())))


def changes_by_fetch(folder):
    change_counts = Counter(
        row["fetch_id"]
        for row in sql(folder, "SELECT fetch_id FROM accepted WHERE NOT unpacked")
    )
    change_counts.update(
        {
            fetch_id: len(keys)
            for (fetch_id, _), keys in complete_snapshots(folder).items()
        }
    )
    return change_counts


def outcomes(folder):
    change_counts = changes_by_fetch(folder)
    broken_counts = Counter()
    for _, fetch_id, _, broken_count, *_ in integrity(folder):
        broken_counts[fetch_id] += broken_count
    etags = {
        row["url"]: row["etag"] for row in read_distinct_rows(folder, "stored_sources")
    }
    for attempt in sorted(
        read_distinct_rows(folder, "fetch_log"), key=lambda row: row["fetch_id"]
    ):
        fetch_id = attempt["fetch_id"]
        url = attempt["url"]
        status = attempt["http_status"]
        if status != 200:
            outcome = "not_modified" if status == 304 else "bad_status"
        elif fetch_id not in broken_counts or broken_counts[fetch_id]:
            outcome = "broken" if fetch_id in broken_counts else "no_files"
        else:
            outcome = "updated" if change_counts[fetch_id] else "unchanged"
            etags[url] = etags.get(url) if attempt["etag"] is None else attempt["etag"]
        yield fetch_id, url, status, outcome, change_counts[fetch_id], etags.get(url)


def ledger(folder):
    change_counts = changes_by_fetch(folder)
    sources = {
        row["url"]: tuple(row.values())
        for row in read_distinct_rows(folder, "stored_sources")
    }
    for attempt in sorted(
        read_distinct_rows(folder, "fetch_log"), key=lambda row: row["fetch_id"]
    ):
        url, etag, _, total_updates, _ = sources.get(
            attempt["url"], (attempt["url"], None, None, 0, None)
        )
        if attempt["http_status"] == 200 and attempt["etag"] is not None:
            etag = attempt["etag"]
        source_type = "cpe_dict" if url.endswith(".xml.gz") else "cve_feed"
        sources[url] = (
            url,
            etag,
            attempt["fetched_at"],
            total_updates + change_counts[attempt["fetch_id"]],
            source_type,
        )
    return sources.values()


def table_sizes(folder):
    def count_rows_and_products(rows_from, products_from):
        statement = f"SELECT (SELECT count(*) FROM {rows_from}), count(DISTINCT (cpe_vendor, cpe_product)) FROM {products_from}"
        return sql(folder, statement)[0].values()

    yield "cves", *count_rows_and_products(
        "winners WHERE NOT unpacked", "ranges WHERE stage = 'files'"
    )
    yield "cpe_updates", *count_rows_and_products(
        *["update_log WHERE NOT unpacked"] * 2
    )
    yield "vulnerable_cpes", *count_rows_and_products(
        *["kept_ranges WHERE stage = 'files'"] * 2
    )
    yield "cpe_dictionary", len(dictionary(folder)), len(
        {key[:2] for key in dictionary(folder)}
    )
    yield "vulnerability_sources", len(ledger(folder)), None


EXPECTED = {
    "cpe_dict_scan": scanned_entries,
    "cpe_dictionary_replace": dictionary,
    "stream_cpe_dict_refresh": dictionary,
    "feed_file_integrity": integrity,
    "source_state_merge": ledger,
    "full_update_run": table_sizes,
    "update_outcome_report": outcomes,
}


@pytest.mark.parametrize("query", EXPECTED)
@pytest.mark.parametrize("archive", ["sample", "odd", "empty"])
def test_query_matches_python_reference(answer, archives, query, archive):
    assert_same_rows(answer(query, archive), EXPECTED[query](archives[archive]))
