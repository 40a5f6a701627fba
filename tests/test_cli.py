import gzip
import re

import pytest

from flawmap.cli import main
from flawmap.functions.feeds import CVE_FEED
from flawmap.queries.catalog import QUERIES, get_equivalent_sql
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import CPE_UPDATES, QUARANTINE, SOURCES, VULNERABLE_CPES
from tests.support import frames
from tests.support.records import (
    make_document,
    make_feed_body,
    item,
    match,
    name,
    slots,
)
from tests.support.results import assert_same_rows, dicts, run_sql


def test_import_restore_update_and_export(spark, archives, tmp_path):
    landing_dir, warehouse_dir, export_dir = (
        str(tmp_path / name) for name in ("landing", "warehouse", "export")
    )
    main(["import", archives["odd"], warehouse_dir])
    main(["restore", archives["odd"], landing_dir])
    main(["update", landing_dir, warehouse_dir, "--once"])
    main(["table", "vulnerable_cpes", warehouse_dir, "--output", export_dir])
    expected = run_sql(archives["odd"], get_equivalent_sql("feed_to_vulnerable_cpes"))
    assert_same_rows(dicts(spark.read.parquet(export_dir)), expected)


def test_query_prints_preview(spark, archives, capsys):
    main(["query", "source_freshness", archives["odd"]])
    assert "remaining_s" in capsys.readouterr().out


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_lands_and_applies_downloads_with_nvd_feed_names(
    spark, warehouse, tmp_path, capsys
):
    valid_file = tmp_path / "first download.gz"
    empty_file = tmp_path / "second download.gz"
    valid_file.write_bytes(
        gzip.compress(make_feed_body(item("A", 1, match(end_including="2"))).encode())
    )
    empty_file.touch()
    landing_dir = str(tmp_path / "landing")
    url = "https://mirror.example/json/cve/1.1/nvdcve-1.1-modified.json.gz"
    main(
        [
            "--feed-names",
            "nvd",
            "land",
            landing_dir,
            url,
            str(valid_file),
            "--etag",
            "e1",
        ]
    )
    (tmp_path / "attempts").write_text(
        f"{url}\t200\t\t{empty_file}\n{url}\t503\tjunk\t\n"
    )
    main(
        [
            "--feed-names",
            "nvd",
            "land",
            landing_dir,
            "--list",
            str(tmp_path / "attempts"),
        ]
    )
    update_args = [
        "--feed-names",
        "nvd",
        "update",
        landing_dir,
        warehouse.root.uri,
        "--once",
        "--tier",
        "fast",
    ]
    with pytest.raises(SystemExit, match="rolled back: file .* broken_file"):
        main([*update_args, "--strict"])
    main(update_args)
    assert warehouse.read(VULNERABLE_CPES).collect() == [slots(end="2")]
    assert warehouse.read(SOURCES).select("url", "etag", "total_updates").collect() == [
        (url, "e1", 1)
    ]
    assert warehouse.read(QUARANTINE).select("reasons").collect() == [
        (["broken_file"],)
    ]

    due_args = [
        "--feed-names",
        "nvd",
        "due",
        warehouse.root.uri,
        "--base-url",
        "https://mirror.example/",
        "--tier",
        "fast",
    ]
    main(due_args)
    assert capsys.readouterr().out == ""
    main([*due_args, "--as-of", "2999-01-01T00:00Z"])
    assert capsys.readouterr().out == f"{url}\te1\n"
    main(["outcomes", warehouse.root.uri])
    assert re.findall("bad_status|broken|updated", capsys.readouterr().out) == [
        "bad_status",
        "broken",
        "updated",
    ]


def test_escape_aware_release_preserves_escaped_colons(spark, warehouse, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    landing.deliver(
        frames.documents(
            spark, make_document(1, make_feed_body(item("A", 1, match(name(r"a\:b")))))
        ),
        CVE_FEED,
    )
    main(["release", landing.root.uri, warehouse.root.uri, "1", "--escape-aware"])
    assert warehouse.read(CPE_UPDATES).select("cpe_product").collect() == [(r"a\:b",)]


def test_all_scheduled_feeds_are_due_for_new_warehouse(warehouse, capsys):
    main(["due", warehouse.root.uri, "--as-of", "2003-12-31T23:30-01:00"])
    paths = [
        *(f"cve/cve-{stem}.json.gz" for stem in (2002, 2003, 2004, "modified")),
        "cpe/cpe-dictionary.xml.gz",
    ]
    assert capsys.readouterr().out == "".join(
        f"https://feeds.example/{path}\t\n" for path in paths
    )
