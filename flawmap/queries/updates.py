"""Update jobs over the archived files. Each runs in a new warehouse and reports on the tables it wrote."""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.jobs import run_concurrently
from flawmap.distributed.rows import union_by_name
from flawmap.distributed.scans import scan, sum_before
from flawmap.functions.feeds import (
    CPE_DICT,
    CVE_FEED,
    FAST,
    FIRST_YEAR,
    PLAIN_NAMES,
    SLOW,
)
from flawmap.operators.outcomes import build_outcome_report
from flawmap.operators.products import explode_cve_products
from flawmap.plans.exports import export_cves
from flawmap.plans.options import DEFAULT_OPTIONS, WITHOUT_RANGES, UpdateOptions
from flawmap.plans.update import FaultyCycleError, apply_update
from flawmap.queries.workspace import (
    AS_OF_YEAR,
    summarise_cves,
    create_seeded_landing,
    create_warehouse,
    create_seeded_warehouse,
)
from flawmap.sources.archive import read_documents, read_table
from flawmap.sources.landing import LandingZone
from flawmap.storage.tables import (
    APPLIED_FILES,
    CPE_DICTIONARY,
    CPE_UPDATES,
    CVE_CHANGES,
    CVES,
    FETCH_OUTCOMES,
    SOURCES,
    VULNERABLE_CPES,
    Table,
)
from flawmap.storage.warehouse import Snapshot, Warehouse
from flawmap.streaming.replay import split_deliveries
from flawmap.streaming.updater import run_updater

_LOG = logging.getLogger(__name__)


def _restore_workspace(
    spark: SparkSession,
    folder: str,
    output: str | None,
    tables: list[Table],
    *source_types: str,
    with_log: bool = False,
) -> tuple[Warehouse, LandingZone]:
    """Create a warehouse seeded with `tables` and a landing zone seeded with the documents of `source_types`."""
    warehouse, landing = run_concurrently(
        spark,
        lambda: create_seeded_warehouse(spark, folder, output, *tables),
        lambda: create_seeded_landing(spark, folder, *source_types, with_log=with_log),
    )
    return warehouse, landing


def _run_full_update(spark: SparkSession, folder: str, output: str | None) -> Snapshot:
    seed_tables = [CVES, CPE_DICTIONARY, SOURCES]
    warehouse, landing = _restore_workspace(
        spark, folder, output, seed_tables, CVE_FEED, CPE_DICT, with_log=True
    )
    run_updater(warehouse, landing)
    return warehouse.snapshot()


def update_outcome_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the updater once and return each fetch attempt's outcome, changes and the ETag that is safe to send next."""
    snapshot = _run_full_update(spark, folder, output)
    return build_outcome_report(snapshot.read(FETCH_OUTCOMES), snapshot.read(SOURCES))


def full_update_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the updater once on all landed files and return row and product counts for the five main tables."""
    snapshot = _run_full_update(spark, folder, output)
    row_marker = lit(1).alias("row")
    product = struct(*PRODUCT_COLUMNS).alias("product")
    table_dfs = {
        CVES.name: union_by_name(
            snapshot.read(CVES).select(row_marker),
            explode_cve_products(snapshot.read(CVES)).select(product),
        ),
        SOURCES.name: snapshot.read(SOURCES).select(row_marker),
    }
    for table in (CPE_UPDATES, VULNERABLE_CPES, CPE_DICTIONARY):
        table_dfs[table.name] = snapshot.read(table).select(row_marker, product)
    table_names = spark.range(1).select(
        explode(lit(list(table_dfs))).alias("table_name")
    )
    combined = union_by_name(
        table_names,
        *(df.withColumn("table_name", lit(name)) for name, df in table_dfs.items()),
    )
    return combined.groupBy("table_name").agg(
        count("row").alias("row_count"),
        when(col("table_name") != SOURCES.name, count_distinct("product")).alias(
            "product_count"
        ),
    )


def _ingest_landed_feeds(
    spark: SparkSession, folder: str, output: str | None, options: UpdateOptions
) -> Warehouse:
    warehouse, landing = _restore_workspace(spark, folder, output, [CVES], CVE_FEED)
    apply_update(warehouse, feeds=landing.files(), options=options)
    return warehouse


def cve_feed_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the landed feed files into the stored CVEs and return each CVE with its source file and item position."""
    warehouse = _ingest_landed_feeds(spark, folder, output, WITHOUT_RANGES)
    return summarise_cves(warehouse.read(CVES), "file_id", "item_pos")


def cve_table_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Merge the landed feed files, export the CVEs with their matches as JSON, and read the export back.

    The export is written under `target`, which defaults to `exports` in the warehouse root.
    """
    warehouse = _ingest_landed_feeds(spark, folder, output, WITHOUT_RANGES)
    exported = read_table(
        spark,
        export_cves(warehouse, target or warehouse.root.path("exports")),
        "stored_cves",
    )
    return exported.withColumn("cpe_pairs", array_join("cpe_pairs", ","))


def cpe_updates_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the landed feed files and return the log of products referenced by each accepted revision."""
    return (
        _ingest_landed_feeds(spark, folder, output, WITHOUT_RANGES)
        .read(CPE_UPDATES)
        .select(*PRODUCT_COLUMNS)
    )


def feed_to_vulnerable_cpes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the landed feed files and return the vulnerable version ranges of the resulting CVEs."""
    return _ingest_landed_feeds(spark, folder, output, DEFAULT_OPTIONS).read(
        VULNERABLE_CPES
    )


def cpe_dictionary_replace(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored dictionary with the latest landed snapshot that has no corrupt files."""
    warehouse, landing = _restore_workspace(
        spark, folder, output, [CPE_DICTIONARY], CPE_DICT
    )
    apply_update(warehouse, dictionaries=landing.files(), options=WITHOUT_RANGES)
    return warehouse.read(CPE_DICTIONARY)


def source_state_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply all files and fetch attempts, and return each feed's ETag, last check time and total update count."""
    warehouse = create_seeded_warehouse(spark, folder, output, CVES, SOURCES)
    feeds, dictionaries = (
        read_documents(spark, folder, source_type)
        for source_type in (CVE_FEED, CPE_DICT)
    )
    apply_update(
        warehouse,
        feeds,
        dictionaries,
        read_table(spark, folder, "fetch_log"),
        WITHOUT_RANGES,
    )
    return warehouse.read(SOURCES).select(
        "url", "etag", "last_update", "total_updates", "source_type"
    )


def fast_feed_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the updater on the modified feed only and return the inserted or updated CVEs."""
    warehouse, landing = _restore_workspace(spark, folder, output, [CVES], CVE_FEED)
    run_updater(warehouse, landing, [FAST], follow_log=False)
    stored_last_modified = min_by("previous_last_modified", "last_modified")
    return (
        warehouse.read(CVE_CHANGES)
        .groupBy("cve_id")
        .agg(
            when(stored_last_modified.isNull(), "inserted")
            .otherwise("updated")
            .alias("change_kind"),
            stored_last_modified.alias("previous_last_modified"),
            F.max("last_modified").alias("last_modified"),
            max_by("match_count", "last_modified").alias("match_count"),
            count("*").alias("accepted_count"),
        )
    )


def _totals(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every other column by `key`, using 0 where a key has no values."""
    combined = union_by_name(*dfs)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.columns
        if name != key
    ]
    return combined.groupBy(key).agg(*sums)


def yearly_feed_bootstrap(
    spark: SparkSession,
    folder: str,
    as_of_year: int = AS_OF_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap an empty warehouse from the yearly feeds and return file, item and CVE counts per feed year."""
    warehouse = create_warehouse(spark, output)
    run_updater(
        warehouse,
        create_seeded_landing(spark, folder, CVE_FEED),
        [SLOW],
        as_of_year=as_of_year,
        follow_log=False,
    )
    snapshot = warehouse.snapshot()
    year = PLAIN_NAMES.year().alias("feed_year")
    return _totals(
        "feed_year",
        spark.range(FIRST_YEAR, as_of_year + 1).selectExpr(
            "CAST(id AS int) AS feed_year"
        ),
        snapshot.read(APPLIED_FILES).select(
            year, lit(1).alias("file_count"), expr("record_count AS item_count")
        ),
        snapshot.read(CVE_CHANGES).select(year, lit(1).alias("accepted_count")),
        snapshot.read(CVES).select(year, lit(1).alias("cve_count")),
    )


def strict_update_rollback(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the feed files in strict mode and return each polling cycle's outcome and resulting row counts."""
    warehouse = create_seeded_warehouse(spark, folder, output, CVES)
    stored_count = warehouse.read(CVES).agg(count("*")).scalar()
    documents = read_documents(spark, folder, CVE_FEED)
    outcome = lit("committed")
    try:
        apply_update(
            warehouse,
            feeds=documents,
            options=UpdateOptions(strict=True, create_ranges=False),
        )
    except FaultyCycleError as error:
        _LOG.warning("%s", error)
        cycle = col("cycle_no")
        failed_cycle = error.fault.cycle_no
        outcome = (
            when(cycle > failed_cycle, "not_run")
            .when(cycle == failed_cycle, "rolled_back")
            .otherwise(outcome)
        )

    changes = warehouse.read(CVE_CHANGES).selectExpr(
        "cycle_no",
        "1 AS accepted_count",
        "int(previous_last_modified IS NULL) AS inserted",
        "pair_count",
    )
    cycle_totals = _totals("cycle_no", documents.select("cycle_no"), changes)
    return scan(
        cycle_totals,
        [],
        ["cycle_no"],
        cves=sum_before("inserted"),
        logged=sum_before("pair_count"),
    ).select(
        "cycle_no",
        outcome.alias("outcome"),
        "accepted_count",
        (stored_count + col("cves") + col("inserted")).alias("cve_count"),
        (col("logged") + col("pair_count")).alias("log_count"),
    )


class StoppingWarehouse(Warehouse):
    """Fault-injecting warehouse for recovery tests that raises on writes to the sources table only."""

    def write_folder(self, folder: str, rows: DataFrame) -> None:
        if folder.startswith(f"{SOURCES.name}/"):
            raise InterruptedError("recovery drill: stopped between two table writes")
        super().write_folder(folder, rows)


def update_resume_after_stop(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Interrupt the last of two batches between table writes, restart, and return per-feed counts to check recovery."""
    warehouse = create_seeded_warehouse(spark, folder, output, CVES, SOURCES)
    documents = read_documents(spark, folder, CVE_FEED)
    *completed_batches, interrupted_batch = split_deliveries(documents, "fetch_id", 2)
    for batch in completed_batches:
        apply_update(warehouse, feeds=batch, options=WITHOUT_RANGES)
    with suppress(InterruptedError):
        apply_update(
            StoppingWarehouse(spark, warehouse.root.uri),
            feeds=interrupted_batch,
            options=WITHOUT_RANGES,
        )

    # Restart from the warehouse path alone. The job receives every file and skips those already applied.
    restarted_warehouse = Warehouse(spark, warehouse.root.uri)
    apply_update(restarted_warehouse, feeds=documents, options=WITHOUT_RANGES)
    snapshot = restarted_warehouse.snapshot()
    totals = _totals(
        "url",
        documents.selectExpr("url", "1 AS files"),
        snapshot.read(SOURCES).select("url", "total_updates"),
        snapshot.read(CPE_UPDATES).selectExpr("url", "1 AS log_count"),
        snapshot.read(CVES).selectExpr("url", "1 AS cve_count"),
    )
    return totals.where("files > 0").drop("files")
