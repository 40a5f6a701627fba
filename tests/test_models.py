"""The models on made-up records whose right answers are known."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit, replace, transform

from flawmap.columns import RANGE_COLUMNS
from flawmap.models.aliases import discover_aliases
from flawmap.models.anomalies import assess_snapshots
from flawmap.models.products import suggest_cve_products
from flawmap.models.severity import predict_severity
from flawmap.models.summary_ranges import extract_ranges
from flawmap.operators.items import with_entries
from flawmap.operators.products import find_rename_components
from flawmap.queries import estimates
from flawmap.queries.workspace import read_archived_revisions
from flawmap.sources.archive import read_stored_cves, read_table
from tests.support import frames
from tests.support.archives import write_archive
from tests.support.records import (
    DICTIONARY_URL,
    MODIFIED_URL,
    START,
    entry,
    make_fetch,
    item,
    match,
    name,
    slots,
    yearly_url,
)
from tests.support.results import assert_same_rows, dicts, read_distinct_rows


def test_answers_do_not_depend_on_what_is_held_out_or_on_row_order(
    spark, archives, answer, tmp_path_factory
):
    items, packages = (
        read_distinct_rows(archives["sample"], table)[::-1]
        for table in ("cve_items", "package_versions")
    )

    def blinded(record):
        if (record["published_date"] or "") < "2024":
            return record
        nodes = record["nodes"] and [
            node and {**node, "children": None} for node in record["nodes"]
        ]
        extra = (
            []
            if nodes is None
            else [{"node_operator": "OR", "cpe_match": [match(name("decoy"))]}]
        )
        return {**record, "severity": "DECOY", "nodes": nodes and nodes + extra}

    def unmapped(package):
        return (
            package
            if package["listed_at"] < estimates.PACKAGE_CUTOFF
            else {**package, "cpe_vendor": "decoy"}
        )

    blind = write_archive(
        tmp_path_factory.mktemp("blind"),
        cve_items=[*map(blinded, items)],
        package_versions=[*map(unmapped, packages)],
    )
    for query in (
        estimates.cve_severity_model,
        estimates.cve_product_suggestion,
        estimates.package_cpe_linker,
    ):
        assert_same_rows(dicts(query(spark, blind)), answer(query.__name__, "sample"))

    early = write_archive(
        tmp_path_factory.mktemp("early"),
        cve_items=[
            record
            for record in items
            if record["fetched_at"] < estimates.FORECAST_CUTOFF
        ],
        stored_cves=read_distinct_rows(archives["sample"], "stored_cves"),
    )
    assert_same_rows(
        dicts(estimates.cve_revision_forecast(spark, early)),
        answer("cve_revision_forecast", "sample"),
    )


def test_models_cope_with_no_examples_and_with_a_single_label(spark, archives):
    schema = "cve_id string, summary string, assigner string, severity string"
    products = expr(
        "CAST(NULL AS array<struct<cpe_vendor string, cpe_product string>>)"
    )
    cves = spark.createDataFrame(
        [("A", "", None, "LOW"), ("B", "?", None, None)], schema
    )
    cves = cves.withColumn("products", products)
    unrated = cves.where("severity IS NULL")
    assert predict_severity(unrated, unrated).collect() == [("B", None, None)]
    assert predict_severity(cves, unrated).collect() == [("B", "LOW", 1.0)]
    assert suggest_cve_products(cves, unrated).collect() == [("B", None, None, 0.0)]
    only_product = expr("array(struct('acme' AS cpe_vendor, 'tool' AS cpe_product))")
    alike = cves.withColumns({"summary": lit("a flaw"), "products": only_product})
    assert {row[1:3] for row in suggest_cve_products(alike, alike).collect()} == {
        ("acme", "tool")
    }
    before_any_item = estimates.cve_revision_forecast(
        spark, archives["odd"], datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert {row.revision_chance for row in before_any_item.collect()} == {0.0}


@pytest.mark.parametrize("ordinary", [10_000, 20_000])
def test_a_rare_telling_word_counts_however_many_other_examples_there_are(
    spark, ordinary
):
    rated = spark.range(ordinary + 150).selectExpr(
        "if(id < 150, 'a wormable flaw', 'a flaw') AS summary",
        "if(id < 150, 'CRITICAL', 'LOW') AS severity",
    )
    pending = spark.createDataFrame(
        [("A", "a wormable flaw"), ("B", "a flaw")], "cve_id string, summary string"
    )
    assert [
        row.predicted_severity for row in predict_severity(rated, pending).collect()
    ] == ["CRITICAL", "LOW"]


def test_ranges_are_read_from_the_usual_phrases_anywhere_in_a_summary(spark):
    cases = {
        "A flaw in Tool before 1.2.3.": [(None, "1.2.3", False, True)],
        "Tool up to 2.0-RC1, as shipped": [(None, "2.0-RC1", False, False)],
        "Tool Prior To version v3.1": [(None, "3.1", False, True)],
        "Tool up to but not including 4": [(None, "4", False, True)],
        "Tool 1.0 through 1.4(2) and 2.x before 2.2": [
            ("1.0", "1.4(2)", False, False),
            ("2", "2.2", False, True),
        ],
        "Office 2019 before 16.1": [(None, "16.1", False, True)],
        "versions >= 1.1, < 1.5": [("1.1", "1.5", False, True)],
        "after 1.0 and before 2.0": [("1.0", "2.0", True, True)],
        "from 1.0 to 2.0; also between 3 and 4": [
            ("1.0", "2.0", False, False),
            ("3", "4", False, False),
        ],
        "Tool 5.1 and earlier, and 7.0 or later": [
            (None, "5.1", False, False),
            ("7.0", None, False, False),
        ],
        "reads up to 4096 bytes before the check": [],
        "filler " * 20_000 + "before\n9.9": [(None, "9.9", False, True)],
    }
    summaries = spark.createDataFrame(
        list(enumerate(cases)), "cve_id int, summary string"
    )
    rows = extract_ranges(summaries).orderBy("mention_pos").collect()
    found = [
        [tuple(row[name] for name in RANGE_COLUMNS) for row in rows if row.cve_id == n]
        for n in range(len(cases))
    ]
    assert found == list(cases.values())


def test_extracted_bounds_agree_with_the_configurations_of_analysed_cves(
    spark, archives
):
    revisions = with_entries(read_archived_revisions(spark, archives["sample"])).where(
        "matches IS NOT NULL"
    )
    stated = revisions.select("cve_id", inline("matches")).select(
        "cve_id", replace("end_version", lit("\\")), "end_version_excluded"
    )
    extracted = set(
        extract_ranges(revisions)
        .select("cve_id", "end_version", "end_version_excluded")
        .collect()
    )
    assert len(extracted) > 300 and len(extracted & set(stated.collect())) > 0.75 * len(
        extracted
    )


@pytest.mark.parametrize("query, archive", [("summary_range_extraction", "sample")])
def test_ranges_are_proposed_only_for_cves_without_a_configuration(
    archives, answer, query, archive
):
    bare = {
        record["cve_id"]
        for record in read_distinct_rows(archives[archive], "cve_items")
        if record["nodes"] == []
    }
    proposed = {row["cve_id"] for row in answer(query, archive)}
    assert proposed and proposed <= bare


def test_aliases_need_more_than_a_common_name_and_skip_known_renames(spark):
    def listed(vendor, product, *versions, **columns):
        return [
            entry(name(product, version, vendor=vendor), **columns)
            for version in versions
        ]

    entries = [
        *listed("acme_project", "web-shop", "1", "2", "3"),
        *listed("Acme", "Web_Shop", "9"),
        *listed("north", "ledger", "1.4", "1.5", "1.6", title="North Ledger 1.4"),
        *listed("n-corp", "ldgr", "7", title="North Ledger 7"),
        *listed("acme", "c\\+\\+", "1", "2"),
        *listed("acme", "c", "1"),
        *listed("acme", "Renamed", "1", "2"),
        *listed("acme", "renamed", "1", successor=name("Renamed")),
        *(
            record
            for vendor in ("east", "west", "south", "polar")
            for record in listed(vendor, "core", "1.0")
        ),
    ]
    packages = frames.make_table_df(
        spark,
        "package_versions",
        [(1, "main", "ledger", "1.5.0", "ledger", "ledger", START)],
    )
    aliases = discover_aliases(
        frames.make_entries_df(spark, *entries), frames.make_cves_df(spark), packages
    )
    assert {tuple(row[:4]) for row in aliases.collect()} == {
        ("Acme", "Web_Shop", "acme_project", "web-shop"),
        ("n-corp", "ldgr", "north", "ledger"),
        ("ledger", "ledger", "north", "ledger"),
    }


def test_renames_are_found_again_when_their_deprecations_are_hidden(spark, archives):
    folder = archives["large"]
    entries = read_table(spark, folder, "cpe_dict_items")
    families = {
        row[1:]: row.component for row in find_rename_components(entries).collect()
    }
    unlinked = transform(
        "cpe23_items",
        lambda own: own.withField("deprecations", F.slice(own["deprecations"], 1, 0)),
    )
    aliases = discover_aliases(
        entries.withColumn("cpe23_items", unlinked),
        read_stored_cves(spark, folder),
        read_table(spark, folder, "package_versions"),
    )
    proposed = aliases.where("NOT same_spelling").collect()
    found = sum(
        row[:2] in families and families[row[:2]] == families.get(row[2:4])
        for row in proposed
    )
    hidden = len(families) - len(set(families.values()))
    print(
        f"{found} of {hidden} hidden links found, among {len(proposed)} proposals with another spelling"
    )
    assert found >= 0.5 * hidden and found >= 0.8 * len(proposed)


def test_suspicious_snapshots_are_held_back_and_normal_ones_pass(spark):
    def cve_snapshot(fetch_id, size=200, withdrawn=2, faulty=3, url=MODIFIED_URL):
        sound = [
            item(f"CVE-2020-{n}", 2, *[match()][: n >= withdrawn])
            for n in range(size - faulty)
        ]
        return [
            {**record, **make_fetch(fetch_id, url)}
            for record in sound + [item(None, 2)] * faulty
        ]

    def dictionary_snapshot(fetch_id, size=400):
        return [
            entry(name(f"p{n}"), **make_fetch(fetch_id, DICTIONARY_URL))
            for n in range(size)
        ]

    normal = [
        cve_snapshot(fetch_id, size=190 + 4 * fetch_id, withdrawn=fetch_id % 4)
        for fetch_id in range(1, 7)
    ]
    odd = [
        cve_snapshot(7, withdrawn=90),
        cve_snapshot(8, faulty=80),
        cve_snapshot(9, size=30),
    ]
    odd += [cve_snapshot(10, size=30), cve_snapshot(11, size=60, url=yearly_url(2020))]
    items = frames.items(spark, *sum(normal + odd, []))
    sizes = {20: 400, 21: 400, 22: 400, 23: 150, 24: 20, 25: 250}
    entries = frames.make_entries_df(
        spark, *sum(map(dictionary_snapshot, sizes, sizes.values()), [])
    )
    etags = {20: "a", 21: "b", 22: "a", 23: "c"}
    log = [
        {**make_fetch(fetch_id, DICTIONARY_URL), "http_status": 200, "etag": etag}
        for fetch_id, etag in etags.items()
    ]
    cves = frames.make_cves_df(
        spark, *((f"CVE-2020-{n}", 1, slots()) for n in range(250))
    )

    assessment = assess_snapshots(
        items, entries, frames.make_table_df(spark, "fetch_log", log), cves
    )
    assert {
        row.fetch_id: row.reasons
        for row in assessment.where("verdict = 'hold'").collect()
    } == {
        7: "mass_withdrawal",
        8: "many_faults",
        9: "shrunken",
        10: "shrunken",
        11: "shrunken",
        22: "stale_dictionary",
        23: "shrunken",
        24: "shrunken",
        25: "shrunken",
    }
    assert {row.fetch_id for row in assessment.where("verdict = 'pass'").collect()} == {
        *range(1, 7),
        20,
        21,
    }

    so_far = assess_snapshots(
        items.where("fetch_id <= 7"), entries.limit(0), frames.attempts(spark), cves
    )
    assert_same_rows(dicts(so_far), dicts(assessment.where("fetch_id <= 7")))


def test_neither_spoiled_snapshots_nor_the_return_to_normal_excuse_a_cut_dictionary(
    spark,
):
    sizes = [400, 404, 100, 398, 300, 20, 20, 20, 20, 300, 401]
    listed = [
        entry(name(f"p{n}"), **make_fetch(at, DICTIONARY_URL))
        for at, size in enumerate(sizes)
        for n in range(size)
    ]
    assessment = assess_snapshots(
        frames.items(spark),
        frames.make_entries_df(spark, *listed),
        frames.attempts(spark),
        frames.make_cves_df(spark),
    )
    verdicts = assessment.orderBy("fetch_id").collect()
    assert [row.reasons for row in verdicts] == [
        "shrunken" if size <= 300 else None for size in sizes
    ]
    assert {row.usual_size for row in verdicts[4:]} == {400}


@pytest.mark.parametrize("query", ["pending_snapshot_admission"])
@pytest.mark.parametrize("archive", ["sample", "large"])
def test_only_the_complete_pending_dictionaries_pass(answer, query, archive):
    verdicts = {
        row["fetch_id"]: row["reasons"]
        for row in answer(query, archive)
        if row["source_type"] == "cpe_dict"
    }
    assert {fetch_id for fetch_id, reasons in verdicts.items() if not reasons} == {
        10492,
        10495,
    }
    assert verdicts[10494] == "shrunken"


@pytest.mark.parametrize("query, archive", [("feed_anomaly_detection", "sample")])
def test_few_ordinary_snapshots_are_held(answer, query, archive):
    verdicts = [row["verdict"] for row in answer(query, archive)]
    assert verdicts.count("hold") <= 0.01 * len(verdicts) < len(verdicts)


@pytest.mark.parametrize(
    "query",
    ["summary_range_extraction", "product_alias_discovery", "feed_anomaly_detection"],
)
@pytest.mark.parametrize("archive", ["odd", "empty"])
def test_open_ended_queries_find_something_exactly_if_there_is_input(
    answer, query, archive
):
    assert bool(answer(query, archive)) == (archive == "odd")
