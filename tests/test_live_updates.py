"""End-to-end tests from download to table update to the next request, on synthetic files, some deliberately truncated."""

import gzip
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join, col, raise_error

from flawmap.cli import main
from flawmap.functions.feeds import CPE_DICT, CVE_FEED, PLAIN_NAMES
from flawmap.operators.outcomes import build_outcome_report
from flawmap.plans import exports
from flawmap.plans.downloads import Download, get_due_feeds, record_downloads
from flawmap.plans.migration import import_stored_tables
from flawmap.plans.options import WITHOUT_RANGES, UpdateOptions
from flawmap.plans.update import apply_update
from flawmap.queries.feeds import cpe_dict_scan, cve_feed_scan
from flawmap.sources.archive import read_table
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import (
    CPE_DICTIONARY,
    CVES,
    FETCH_OUTCOMES,
    QUARANTINE,
    SNAPSHOT_VERDICTS,
    SOURCES,
)
from flawmap.storage.warehouse import Warehouse
from flawmap.streaming.updater import run_updater
from tests.support import frames
from tests.support.archives import write_archive
from tests.support.records import (
    DICTIONARY_URL,
    MODIFIED_URL,
    day,
    make_dictionary_body,
    make_document,
    entry,
    make_feed_body,
    item,
    match,
    name,
    slots,
    yearly_url,
)
from tests.support.results import bag


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def packed(tmp_path):
    def write_gzip(body):
        path = tmp_path / f"{hash(body)}.gz"
        path.write_bytes(gzip.compress(body.encode()))
        return str(path)

    return write_gzip


def collect_sorted_rows(df, *columns):
    return sorted(bag(df.select(*columns)).elements())


def collect_outcomes(warehouse):
    outcomes_df = build_outcome_report(
        warehouse.read(FETCH_OUTCOMES), warehouse.read(SOURCES)
    ).orderBy("fetch_id")
    return outcomes_df.select("outcome", "num_updates", "next_etag").collect()


def test_etag_advances_only_after_snapshot_is_fully_applied(
    warehouse, landing, packed, tmp_path
):
    record_downloads(
        landing,
        [
            Download(
                MODIFIED_URL, day(1), packed(make_feed_body(item("A", 1))), etag="sound"
            )
        ],
    )
    with pytest.raises(Exception, match="vanished"):
        record_downloads(
            landing,
            [
                Download(
                    MODIFIED_URL, day(2), str(tmp_path / "vanished.gz"), etag="lost"
                )
            ],
        )
    truncated_after_first_part = make_feed_body(
        *(item(f"B{n}", 1) for n in range(500))
    )[:-9]
    record_downloads(
        landing,
        [
            Download(
                MODIFIED_URL, day(3), packed(truncated_after_first_part), etag="cut"
            )
        ],
    )
    run_updater(warehouse, landing, options=WITHOUT_RANGES)

    assert collect_outcomes(warehouse) == [
        ("updated", 1, "sound"),
        ("broken", 0, "sound"),
    ]
    assert get_due_feeds(warehouse, day(4), tiers=["fast"]).collect() == [
        (MODIFIED_URL, "sound")
    ]


def test_feeds_with_same_fetch_timestamp_are_both_applied(warehouse, landing, packed):
    for cve_id, url in (("A", MODIFIED_URL), ("B", yearly_url(2020))):
        record_downloads(
            landing, [Download(url, day(1), packed(make_feed_body(item(cve_id, 1))))]
        )
        run_updater(warehouse, landing, options=WITHOUT_RANGES)
    assert collect_sorted_rows(warehouse.read(CVES), "cve_id") == [("A",), ("B",)]
    assert landing.attempts().select("fetch_id").distinct().count() == 2


def test_changes_are_counted_when_fetch_attempt_is_logged_in_later_batch(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "flawmap")
    feeds_df = frames.documents(
        spark, make_document(1, make_feed_body(item("A", 1), item("B", 1)))
    )
    apply_update(
        warehouse, feeds_df, attempts=frames.attempts(spark), options=WITHOUT_RANGES
    )
    assert warehouse.read(SOURCES).isEmpty() and collect_outcomes(warehouse) == []

    for attempt in ((1, 200, "e1"), (2, 200, "e2")):
        apply_update(
            warehouse, attempts=frames.attempts(spark, attempt), options=WITHOUT_RANGES
        )
        assert collect_sorted_rows(warehouse.read(SOURCES), "total_updates") == [(2,)]
    assert collect_outcomes(warehouse) == [("updated", 2, "e1"), ("no_files", 0, "e1")]
    assert f"{MODIFIED_URL}: 1 attempts updated, 2 changes" in caplog.messages


def test_updater_skips_other_tiers_and_already_applied_files(
    spark, warehouse, landing, tmp_path
):
    def delete_landed_file(url):
        (file,) = landing.files().where(col("url") == url).collect()
        Path(file.path.removeprefix("file:")).unlink()

    fast_doc = make_document(1, make_feed_body(item("A", 1)))
    slow_doc = make_document(2, make_feed_body(item("B", 1)), url=yearly_url(2020))
    landing.deliver(frames.documents(spark, fast_doc, slow_doc), CVE_FEED)
    delete_landed_file(slow_doc["url"])
    run_updater(warehouse, landing, ["fast"], options=WITHOUT_RANGES)
    snapshot = warehouse.snapshot()
    delete_landed_file(fast_doc["url"])
    run_updater(warehouse, landing, ["fast", "dict"], options=WITHOUT_RANGES)
    assert warehouse.snapshot() == snapshot and collect_sorted_rows(
        snapshot.read(CVES), "cve_id"
    ) == [("A",)]


def test_suspicious_snapshots_are_quarantined_until_released(spark, warehouse, landing):
    def ingest(fetch_id, num_products, *matches):
        items = [item(f"CVE-{n}", fetch_id, *matches) for n in range(100)]
        entries = [entry(name(f"p{n}")) for n in range(num_products)]
        landing.deliver(
            frames.documents(spark, make_document(fetch_id, make_feed_body(*items))),
            CVE_FEED,
        )
        landing.deliver(
            frames.documents(
                spark,
                make_document(
                    fetch_id + 1, make_dictionary_body(*entries), url=DICTIONARY_URL
                ),
            ),
            CPE_DICT,
        )
        run_updater(
            warehouse,
            landing,
            options=UpdateOptions(hold_suspicious=True, create_ranges=False),
            follow_log=False,
        )
        return warehouse.snapshot()

    baseline = ingest(10, 200, match())
    after_suspicious = ingest(20, 30)
    assert all(
        after_suspicious.layout(table) == baseline.layout(table)
        for table in (CVES, CPE_DICTIONARY)
    )
    quarantined = collect_sorted_rows(
        after_suspicious.read(QUARANTINE), "fetch_id", array_join("reasons", ",")
    )
    assert quarantined == [(20, "mass_withdrawal"), (21, "shrunken")]
    assert [row.outcome for row in collect_outcomes(warehouse)] == [
        "updated",
        "updated",
        "held",
        "held",
    ]

    main(["release", landing.root.uri, warehouse.root.uri, "21"])
    assert warehouse.read(CPE_DICTIONARY).count() == 30
    assert [row.outcome for row in collect_outcomes(warehouse)] == [
        "updated",
        "updated",
        "held",
        "updated",
    ]
    assert ingest(30, 31, match()).read(CPE_DICTIONARY).count() == 31


def test_yearly_feed_uses_stored_cve_count_for_its_year_as_baseline_until_a_snapshot_passes(
    spark, warehouse, tmp_path
):
    landing = LandingZone(
        spark, str(tmp_path / "landing"), replace(PLAIN_NAMES, cve_prefix="flaws-")
    )

    def upsert_cves(years, count):
        with warehouse.transaction() as txn:
            cve_ids = [f"CVE-{year}-{n}" for year in years for n in range(count)]
            txn.upsert(
                CVES,
                CVES.pad(
                    frames.make_cves_df(spark, *((cve_id, 1) for cve_id in cve_ids))
                ),
            )

    def make_snapshot(fetch_id, year, count):
        body = make_feed_body(*(item(f"CVE-{year}-{n}", 1) for n in range(count)))
        return make_document(
            fetch_id, body, url=f"https://feeds.example/flaws-{year}.json.gz"
        )

    def ingest(*snapshots):
        landing.deliver(frames.documents(spark, *snapshots), CVE_FEED)
        run_updater(
            warehouse,
            landing,
            options=replace(WITHOUT_RANGES, hold_suspicious=True),
            follow_log=False,
        )

    upsert_cves([2020, 2021], 200)
    ingest(make_snapshot(1, 2020, 200), make_snapshot(2, 2021, 20))
    # Other feeds add many more 2020 CVEs, which must not override the baseline set by the snapshot that passed.
    upsert_cves([2020], 2000)
    ingest(make_snapshot(3, 2020, 201), make_snapshot(4, 2021, 199))
    verdicts = (
        warehouse.read(SNAPSHOT_VERDICTS)
        .orderBy("fetch_id")
        .select("verdict", "usual_size")
        .collect()
    )
    assert verdicts == [("pass", 200), ("hold", 200), ("pass", 200), ("pass", 200)]


def test_first_dictionary_snapshot_uses_stored_dictionary_size_as_baseline(
    spark, warehouse
):
    def make_snapshot(fetch_id, count):
        return make_document(
            fetch_id,
            make_dictionary_body(*(entry(name(f"p{n}")) for n in range(count))),
            url=DICTIONARY_URL,
        )

    with warehouse.transaction() as txn:
        imported_rows = [slots(f"p{n}")[:8] for n in range(200)]
        txn.replace(
            CPE_DICTIONARY, spark.createDataFrame(imported_rows, CPE_DICTIONARY.ddl)
        )
    snapshots_df = frames.documents(
        spark, make_snapshot(1, 140), make_snapshot(2, 195), make_snapshot(3, 140)
    )
    apply_update(
        warehouse,
        dictionaries=snapshots_df,
        options=replace(WITHOUT_RANGES, hold_suspicious=True),
    )
    verdicts = (
        warehouse.read(SNAPSHOT_VERDICTS)
        .orderBy("fetch_id")
        .select("reasons", "usual_size")
        .collect()
    )
    assert verdicts == [("shrunken", 200), (None, 200), ("shrunken", 195)]
    assert warehouse.read(CPE_DICTIONARY).count() == 195


def test_export_bootstraps_new_warehouse_and_remains_latest_after_failed_export(
    spark, warehouse, tmp_path, monkeypatch
):
    control_char_match = match(start_including="\x1f", end_excluding="\\u001F")
    feeds_df = frames.documents(
        spark,
        make_document(
            1, make_feed_body(item("A", 1, control_char_match), item("B", 1))
        ),
    )
    apply_update(warehouse, feeds_df, options=WITHOUT_RANGES)
    export_dir = str(tmp_path / "exports")
    first_export = exports.export_cves(warehouse, export_dir)
    expected_json = (
        r'[["acme","tool","*","*","*","*","*","*","\u001f","\\u001F",false,true]]'
    )
    assert collect_sorted_rows(
        read_table(spark, first_export, "stored_cves"), "cve_id", "matches_json"
    ) == [("A", expected_json), ("B", None)]

    new_warehouse = Warehouse(spark, str(tmp_path / "successor"))
    import_stored_tables(new_warehouse, first_export, (CVES,))
    apply_update(new_warehouse, feeds_df, options=WITHOUT_RANGES)
    second_export = exports.export_cves(new_warehouse, export_dir)
    assert collect_outcomes(new_warehouse) == [("unchanged", 0, None)]
    assert sorted(read_table(spark, second_export, "stored_cves").collect()) == sorted(
        read_table(spark, first_export, "stored_cves").collect()
    )

    monkeypatch.setattr(
        exports, "entries_to_json", lambda _: raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        exports.export_cves(warehouse, export_dir)
    assert (
        exports.find_latest_export(spark, export_dir) == second_export != first_export
    )


@pytest.mark.parametrize(
    "scan, table, body",
    [
        (cve_feed_scan, "cve_feed_files", make_feed_body(item("A", 1))),
        (cpe_dict_scan, "cpe_dict_files", make_dictionary_body(entry(name()))),
    ],
    ids=[CVE_FEED, CPE_DICT],
)
def test_scan_quarantines_corrupt_files_in_output_warehouse(
    spark, warehouse, tmp_path, scan, table, body
):
    archive_dir = write_archive(
        tmp_path, **{table: [make_document(1, body), make_document(2, body[:-5])]}
    )
    assert collect_sorted_rows(
        scan(spark, archive_dir, output=warehouse.root.uri), "file_id"
    ) == [(1,)]
    assert warehouse.read(QUARANTINE).select(
        "file_id", "reasons", "record"
    ).collect() == [(2, ["broken_file"], body[:-5])]
