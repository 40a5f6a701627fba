"""Tests that batch I/O scales with batch size rather than table size. All data is synthetic."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from flawmap.operators.ranges import explode_entries, vulnerable_ranges
from flawmap.plans.migration import import_stored_tables
from flawmap.plans.options import WITHOUT_RANGES, UpdateOptions
from flawmap.plans.ranges import rebuild_ranges
from flawmap.plans.update import apply_update
from flawmap.session import derive_session
from flawmap.sources.archive import read_table
from flawmap.sources.cve_json import read_feed_items
from flawmap.storage import tables
from flawmap.storage.warehouse import PARTITION_BYTES_SETTING, Warehouse
from flawmap.streaming.monitors import start_package_alerts, start_source_health
from flawmap.streaming.revisions import (
    start_item_ingest,
    start_product_activity,
    start_revision_archive,
)
from tests.support import frames
from tests.support.records import (
    MODIFIED_URL,
    START,
    make_document,
    make_feed_body,
    make_fetch,
    item,
    match,
    name,
    slots,
    yearly_url,
)
from tests.support.results import bag

CVE_TABLES = tables.CVES, tables.RANGE_COUNTS, tables.VULNERABLE_CPES


class ReadTrackingWarehouse(Warehouse):
    """A warehouse with small partitions that records which folders are read."""

    def __init__(self, spark, root, partition_bytes):
        super().__init__(
            derive_session(spark, {PARTITION_BYTES_SETTING: str(partition_bytes)}),
            str(root),
        )
        self.opened = set()

    def read_folders(self, folders, ddl):
        self.opened.update(folders)
        return super().read_folders(folders, ddl)

    def watch(self, action):
        """Run `action` and track its I/O for `chunks_read` and `chunks_written`."""
        self.before = self.snapshot()
        self.opened.clear()
        action()

    def stream(self, start_query, batch_df):
        input_path = self.root.path("inbox")
        batch_df.write.mode("append").parquet(input_path)
        self.watch(
            lambda: start_query(
                self.spark.readStream.schema(batch_df.schema).parquet(input_path), self
            ).awaitTermination()
        )

    def chunks_read(self, table):
        return {
            chunk for chunk in self.before.layout(table) if chunk.folder in self.opened
        }

    def chunks_written(self, table):
        return set(self.snapshot().layout(table)) - set(self.before.layout(table))


@pytest.fixture
def watched(spark, tmp_path):
    return ReadTrackingWarehouse(spark, tmp_path, 500)


def assert_last_batch_stays_in_one_partition(
    warehouse, start_query, batches, *partitioned_tables
):
    """The first batch creates tiny partitions. The size limit is then reset so that later batches do not split them."""
    for batch_df in batches:
        warehouse.stream(start_query, batch_df)
        warehouse.spark.conf.unset(PARTITION_BYTES_SETTING)
    for table in partitioned_tables:
        touched_partitions = {
            chunk.start
            for chunk in warehouse.chunks_read(table) | warehouse.chunks_written(table)
        }
        assert (
            len(touched_partitions) == 1
            and len(warehouse.before.partitions(table)) >= 3
        ), table.name


def make_revisions_df(spark, count, end):
    return frames.items(
        spark,
        *(
            item(f"C{n}", n + end, match(name(f"p{n}"), end_including=str(end)))
            for n in range(count)
        ),
    )


def test_range_refresh_touches_one_partition(spark, watched):
    batches = [
        make_revisions_df(spark, 30, 1),
        make_revisions_df(spark, 2, 2),
        make_revisions_df(spark, 1, 3),
    ]
    assert_last_batch_stays_in_one_partition(
        watched, start_item_ingest, batches, *CVE_TABLES
    )
    expected = [slots(f"p{n}", end=str(max(3 - n, 1))) for n in range(30)]
    assert sorted(watched.read(tables.VULNERABLE_CPES).collect()) == sorted(expected)


def test_revision_with_unchanged_entries_skips_range_tables(spark, tmp_path):
    warehouse = ReadTrackingWarehouse(spark, tmp_path, 1 << 20)
    for day in (1, 2):
        warehouse.stream(
            start_item_ingest,
            frames.items(spark, item("A", day, match(end_including="1")), first_id=day),
        )
    touched_tables = [
        table
        for table in CVE_TABLES
        if warehouse.chunks_read(table) | warehouse.chunks_written(table)
    ]
    assert touched_tables == [tables.CVES]


def test_typical_batch_io_is_stable_when_tables_grow_tenfold(spark, tmp_path):
    """The data is skewed: a third of the entries, in both the tables and the batch, belong to one product."""

    def measure_io(cve_count):
        warehouse = ReadTrackingWarehouse(spark, tmp_path / str(cve_count), 40_000)
        product_sql = "if(id % 3 = 0, 'kernel', md5(string(id DIV 9)))"
        bounds_sql = [
            f"concat({bound}, '.', crc32(string(id)), '.', crc32(string(id + {bound})))"
            for bound in (1, 2)
        ]
        entry_sql = f"struct('acme', {product_sql}, '*', '*', '*', '*', '*', '*', {', '.join(bounds_sql)}, false, false)"
        cves_df = warehouse.spark.range(cve_count).selectExpr(
            "format_string('CVE-2020-%07d', id) AS cve_id",
            "timestamp_seconds(id) AS last_modified",
            f"CAST(array({entry_sql}) AS {tables.CVES.columns['matches']}) AS matches",
        )
        with warehouse.transaction() as txn:
            txn.replace(tables.CVES, tables.CVES.pad(cves_df))
            rebuild_ranges(txn, explode_entries(cves_df))

        def make_revision(number):
            bounds = {"start_including": f"1.{number}", "end_excluding": "3"}
            return item(
                f"CVE-2020-{number:07}",
                1,
                match(name(f"{number:x}" if number % 3 else "kernel"), **bounds),
            )

        warehouse.stream(
            start_item_ingest,
            frames.items(
                spark,
                *map(make_revision, random.Random(0).sample(range(cve_count), 31)),
            ),
        )
        byte_counts = Counter()
        for table in CVE_TABLES:
            byte_counts["stored", table.name] = sum(
                chunk.size for chunk in warehouse.before.layout(table)
            )
            byte_counts["read", table.name] = sum(
                chunk.size for chunk in warehouse.chunks_read(table)
            )
            byte_counts["written", table.name] = sum(
                chunk.size for chunk in warehouse.chunks_written(table)
            )
        return warehouse, byte_counts

    with ThreadPoolExecutor() as pool:
        (warehouse, small_bytes), (_, large_bytes) = pool.map(
            measure_io, [60_000, 600_000]
        )
    for metric, table in small_bytes:
        growth = large_bytes[metric, table] / small_bytes[metric, table]
        assert growth > 9 if metric == "stored" else growth < 1.6, (metric, table)
    rebuilt_df = vulnerable_ranges(explode_entries(warehouse.read(tables.CVES)))
    assert bag(warehouse.read(tables.VULNERABLE_CPES)) == bag(rebuilt_df)


def test_median_modified_feed_snapshot_prunes_most_partitions(
    spark, archives, tmp_path
):
    warehouse = ReadTrackingWarehouse(spark, tmp_path, 16_000)
    import_stored_tables(warehouse, archives["large"], (tables.CVES,))
    files_df = read_table(warehouse.spark, archives["large"], "cve_feed_files").where(
        col("url") == MODIFIED_URL
    )
    snapshot_sizes_df = (
        read_feed_items(files_df.distinct()).where("intact").groupBy("fetch_id").count()
    )
    snapshots_by_size = snapshot_sizes_df.orderBy("count", "fetch_id").collect()
    fetch_id, item_count = snapshots_by_size[len(snapshots_by_size) // 2]

    warehouse.watch(
        lambda: apply_update(
            warehouse,
            files_df.where(col("fetch_id") == fetch_id),
            options=WITHOUT_RANGES,
        )
    )
    read_count = len(warehouse.chunks_read(tables.CVES))
    partition_count = len(warehouse.before.partitions(tables.CVES))
    assert item_count > 20 and 0 < read_count < partition_count / 2


def test_mass_withdrawal_check_reads_only_affected_partitions(spark, watched):
    stored_df = frames.make_cves_df(
        watched.spark,
        *((f"CVE-2020-{n:04}", 1, slots(f"p{n}", end="1")) for n in range(1000)),
    )
    watched.spark.conf.set(PARTITION_BYTES_SETTING, "3000")
    with watched.transaction() as txn:
        txn.replace(tables.CVES, tables.CVES.pad(stored_df))

    feeds_df = frames.documents(
        watched.spark,
        make_document(
            1, make_feed_body(*(item(f"CVE-2020-{n:04}", 2) for n in range(31)))
        ),
    )
    options = UpdateOptions(hold_suspicious=True, create_ranges=False)
    watched.watch(lambda: apply_update(watched, feeds_df, options=options))
    verdicts = (
        watched.read(tables.SNAPSHOT_VERDICTS)
        .select("withdrawn_share", "reasons")
        .collect()
    )
    assert verdicts == [(1.0, "mass_withdrawal")]
    assert (
        len(watched.chunks_read(tables.CVES)) == 1
        and len(watched.before.partitions(tables.CVES)) >= 5
    )


def test_revision_archive_touches_one_partition(spark, watched):
    batches = [make_revisions_df(spark, 30, 1), make_revisions_df(spark, 1, 2)]
    assert_last_batch_stays_in_one_partition(
        watched, start_revision_archive, batches, tables.REVISION_ARCHIVE
    )


def test_product_activity_touches_one_partition(spark, watched):
    batches = [make_revisions_df(spark, 30, 1), make_revisions_df(spark, 1, 2)]
    partitioned_tables = tables.PRODUCT_REVISIONS, tables.PRODUCT_ACTIVITY
    assert_last_batch_stays_in_one_partition(
        watched, start_product_activity, batches, *partitioned_tables
    )


def test_package_alerts_touch_one_partition(spark, watched):
    with watched.transaction() as txn:
        txn.replace(
            tables.VULNERABLE_CPES,
            frames.make_ranges_df(spark, *(slots(f"p{n}", end="2") for n in range(30))),
        )
    packages = [(n, "main", "tool", "1", "acme", f"p{n}", START) for n in range(30)]
    batches = [
        frames.make_table_df(spark, "package_versions", rows)
        for rows in (packages[1:], packages[:1])
    ]
    partitioned_tables = tables.VULNERABLE_CPES, tables.PACKAGE_ALERTS
    assert_last_batch_stays_in_one_partition(
        watched, start_package_alerts, batches, *partitioned_tables
    )


def test_source_health_touches_one_partition(spark, watched):
    def start_query(stream_df, warehouse):
        return start_source_health(stream_df, warehouse, warehouse.read(tables.SOURCES))

    fetch_log = [
        {**make_fetch(200 * n, yearly_url(2000 + n % 30)), "http_status": 304}
        for n in range(1, 32)
    ]
    batches = [
        frames.make_table_df(spark, "fetch_log", rows)
        for rows in (fetch_log[:-1], fetch_log[-1:])
    ]
    assert_last_batch_stays_in_one_partition(
        watched, start_query, batches, tables.COUNTED_ATTEMPTS, tables.SOURCE_HEALTH
    )
