"""Command-line interface. See `python -m flawmap --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flawmap.functions.feeds import (
    CPE_DICT,
    CVE_FEED,
    HTTP_OK,
    NVD_NAMES,
    PLAIN_NAMES,
    TIERS,
)
from flawmap.operators.outcomes import build_outcome_report
from flawmap.plans.downloads import Download, get_due_feeds, record_downloads
from flawmap.plans.exports import export_cves
from flawmap.plans.migration import (
    IMPORTED_TABLES,
    import_stored_tables,
    restore_landing,
)
from flawmap.plans.options import UpdateOptions
from flawmap.plans.retraction import retract_landed
from flawmap.plans.update import FaultyCycleError, apply_update
from flawmap.queries.catalog import QUERIES
from flawmap.session import build_session
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import (
    CVE_RETRACTIONS,
    CVES,
    FETCH_OUTCOMES,
    SOURCES,
    TABLES,
    VULNERABLE_CPES,
)
from flawmap.storage.warehouse import Warehouse
from flawmap.streaming.updater import run_updater

_FEED_NAMES = {"plain": PLAIN_NAMES, "nvd": NVD_NAMES}


def _create_landing_zone(
    spark: SparkSession, arguments: argparse.Namespace
) -> LandingZone:
    return LandingZone(spark, arguments.landing, _FEED_NAMES[arguments.feed_names])


def _run_update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_updater(
        Warehouse(spark, arguments.warehouse),
        _create_landing_zone(spark, arguments),
        tiers=arguments.tier,
        interval=None if arguments.once else arguments.interval,
        options=UpdateOptions(
            arguments.strict,
            arguments.hold_suspicious,
            escape_aware=arguments.escape_aware,
        ),
        follow_log=not arguments.no_log,
    )


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = (CVES, VULNERABLE_CPES) if arguments.cves_only else IMPORTED_TABLES
    import_stored_tables(
        Warehouse(spark, arguments.warehouse), arguments.archive, tables
    )


def _run_restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    restore_landing(_create_landing_zone(spark, arguments), arguments.archive)


def _run_land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    now, downloads = datetime.now(UTC), []
    if arguments.url:
        downloads.append(
            Download(
                arguments.url, now, arguments.file, arguments.status, arguments.etag
            )
        )
    for line in filter(
        None, Path(arguments.list).read_text().splitlines() if arguments.list else []
    ):
        url, status, etag, path = line.split("\t")
        fetched_at = now + timedelta(milliseconds=len(downloads))
        downloads.append(
            Download(url, fetched_at, path or None, int(status), etag or None)
        )
    record_downloads(_create_landing_zone(spark, arguments), downloads)


def _run_due(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed_names = _FEED_NAMES[arguments.feed_names]
    feed_names = replace(feed_names, base_url=arguments.base_url or feed_names.base_url)
    as_of = arguments.as_of or datetime.now(UTC)
    for feed in get_due_feeds(
        Warehouse(spark, arguments.warehouse), as_of, feed_names, arguments.tier
    ).collect():
        print(feed.url, feed.etag or "", sep="\t")


def _run_outcomes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    snapshot = Warehouse(spark, arguments.warehouse).snapshot()
    report_df = build_outcome_report(
        snapshot.read(FETCH_OUTCOMES), snapshot.read(SOURCES)
    )
    _write_or_show(report_df.orderBy("fetch_id", ascending=False), arguments.output)


def _run_release(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files_df = (
        _create_landing_zone(spark, arguments)
        .files()
        .where(col("fetch_id").isin(arguments.fetch_ids))
    )
    feeds_df, dictionaries_df = (
        files_df.where(col("source_type") == source_type)
        for source_type in (CVE_FEED, CPE_DICT)
    )
    options = UpdateOptions(escape_aware=arguments.escape_aware)
    apply_update(
        Warehouse(spark, arguments.warehouse),
        feeds_df,
        dictionaries_df,
        options=options,
    )


def _run_retract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    options = UpdateOptions(create_ranges=False, escape_aware=arguments.escape_aware)
    retract_landed(
        warehouse, _create_landing_zone(spark, arguments), arguments.fetch_ids, options
    )
    report_df = warehouse.read(CVE_RETRACTIONS).where(
        col("retracted_fetch_id").isin(arguments.fetch_ids)
    )
    _write_or_show(report_df, arguments.output)


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(export_cves(Warehouse(spark, arguments.warehouse), arguments.target))


def _run_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        Warehouse(spark, arguments.warehouse).read(TABLES[arguments.name]),
        arguments.output,
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    writes_tables = "output" in inspect.signature(query).parameters
    _write_or_show(
        query(
            spark,
            arguments.archive,
            **({"output": arguments.tables} if writes_tables else {}),
        ),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=48)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flawmap", description="Keep and query tables of software vulnerabilities."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="also log what Spark does"
    )
    parser.add_argument(
        "--feed-names",
        choices=_FEED_NAMES,
        default="plain",
        help="how the feeds' files are named",
    )
    subparsers = parser.add_subparsers(required=True)

    update_parser = subparsers.add_parser(
        "update", help="apply landed files to the tables"
    )
    update_parser.add_argument("landing")
    update_parser.add_argument("warehouse")
    update_parser.add_argument(
        "--tier",
        action="append",
        default=[],
        choices=TIERS,
        help="may be repeated; default: all",
    )
    update_parser.add_argument(
        "--once", action="store_true", help="apply what has landed, then exit"
    )
    update_parser.add_argument(
        "--interval", default="1 minute", help="how often to look for new files"
    )
    update_parser.add_argument(
        "--strict", action="store_true", help="stop at the first faulty polling cycle"
    )
    update_parser.add_argument(
        "--hold-suspicious",
        action="store_true",
        help="quarantine snapshots unlike earlier ones",
    )
    update_parser.add_argument(
        "--no-log", action="store_true", help="the downloader keeps no log of attempts"
    )
    update_parser.set_defaults(run=_run_update)

    due_parser = subparsers.add_parser(
        "due", help="print the url and safe ETag of each feed that should be fetched"
    )
    due_parser.add_argument("warehouse")
    due_parser.add_argument(
        "--base-url",
        help="where the feeds are served; by default the publisher's own address",
    )
    due_parser.add_argument(
        "--tier",
        action="append",
        default=[],
        choices=TIERS,
        help="may be repeated; default: all",
    )
    due_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="an ISO time; default: now"
    )
    due_parser.set_defaults(run=_run_due)

    land_parser = subparsers.add_parser(
        "land", help="record download attempts and land the snapshots that they brought"
    )
    land_parser.add_argument("landing")
    land_parser.add_argument(
        "--list",
        help="a file of more attempts: url, status, ETag and gzip file, separated by tabs",
    )
    land_parser.add_argument("url", nargs="?")
    land_parser.add_argument("file", nargs="?", help="the downloaded gzip file")
    land_parser.add_argument(
        "--status", type=int, default=HTTP_OK, help="the HTTP status of the attempt"
    )
    land_parser.add_argument("--etag")
    land_parser.set_defaults(run=_run_land)

    outcomes_parser = subparsers.add_parser(
        "outcomes",
        help="preview or export what became of each attempt, the newest first",
    )
    outcomes_parser.add_argument("warehouse")
    outcomes_parser.set_defaults(run=_run_outcomes)

    release_parser = subparsers.add_parser(
        "release", help="apply snapshots that were held back as suspicious"
    )
    release_parser.add_argument("landing")
    release_parser.add_argument("warehouse")
    release_parser.add_argument("fetch_ids", nargs="+", type=int)
    release_parser.set_defaults(run=_run_release)

    retract_parser = subparsers.add_parser(
        "retract", help="take back applied snapshots, and list the CVEs repaired"
    )
    retract_parser.add_argument("landing")
    retract_parser.add_argument("warehouse")
    retract_parser.add_argument("fetch_ids", nargs="+", type=int)
    retract_parser.set_defaults(run=_run_retract)

    export_parser = subparsers.add_parser(
        "export", help="publish the CVE table with JSON matches, and print where"
    )
    export_parser.add_argument("warehouse")
    export_parser.add_argument("target")
    export_parser.set_defaults(run=_run_export)

    import_parser = subparsers.add_parser(
        "import", help="start a warehouse from an archive's stored tables"
    )
    import_parser.add_argument("archive")
    import_parser.add_argument("warehouse")
    import_parser.add_argument(
        "--cves-only",
        action="store_true",
        help="the folder is an export, with no other tables",
    )
    import_parser.set_defaults(run=_run_import)

    restore_parser = subparsers.add_parser(
        "restore", help="land an archive's documents and attempts"
    )
    restore_parser.add_argument("archive")
    restore_parser.add_argument("landing")
    restore_parser.set_defaults(run=_run_restore)

    table_parser = subparsers.add_parser("table", help="preview or export a table")
    table_parser.add_argument("name", choices=TABLES)
    table_parser.add_argument("warehouse")
    table_parser.set_defaults(run=_run_table)

    query_help = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help="run a query over an archive",
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("archive")
    query_parser.add_argument(
        "--tables",
        help="a new folder for the tables that the query writes, if it writes any",
    )
    query_parser.set_defaults(run=_run_query)

    for subparser in (update_parser, release_parser, retract_parser):
        subparser.add_argument(
            "--escape-aware",
            action="store_true",
            help="keep escaped colons in the product log",
        )
    for subparser in (table_parser, query_parser, outcomes_parser, retract_parser):
        subparser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of a preview",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flawmap").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    if arguments.verbose:
        spark.sparkContext.setLogLevel("INFO")
    try:
        arguments.run(spark, arguments)
    except FaultyCycleError as error:
        raise SystemExit(f"flawmap: {error}") from error
