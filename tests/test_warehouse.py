from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import raise_error

from flawmap.session import derive_session
from flawmap.storage.tables import Table
from flawmap.storage.warehouse import PARTITION_BYTES_SETTING, Warehouse
from tests.support.results import bag

STATE_TABLE = Table(
    "state", {"id": "int", "value": "string"}, key=("id",), sorted_by=("id",)
)
LOG_TABLE = Table("log", {"id": "int", "value": "string"})


def make_state_df(warehouse, *rows):
    return warehouse.spark.createDataFrame(rows, STATE_TABLE.ddl).coalesce(1)


def commit(warehouse, *rows):
    with warehouse.transaction() as txn:
        txn.upsert(STATE_TABLE, make_state_df(warehouse, *rows))
        txn.append(LOG_TABLE, make_state_df(warehouse, *rows))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(STATE_TABLE).dtypes == [("id", "int"), ("value", "string")]
    assert warehouse.read(STATE_TABLE).isEmpty() and not warehouse.snapshot().has(
        STATE_TABLE
    )


def test_upsert_replaces_by_key_and_earlier_snapshots_stay_readable(warehouse):
    commit(warehouse, (1, "a"), (2, "a"))
    commit(warehouse, (2, "b"), (3, "b"))
    commit(warehouse, (2, None))
    assert bag(warehouse.read(STATE_TABLE)) == Counter([(1, "a"), (2, None), (3, "b")])
    assert warehouse.read(LOG_TABLE).count() == 5
    assert bag(warehouse.snapshot(2).read(STATE_TABLE)) == Counter(
        [(1, "a"), (2, "b"), (3, "b")]
    )


def with_partition_bytes(warehouse, num_bytes):
    return Warehouse(
        derive_session(warehouse.spark, {PARTITION_BYTES_SETTING: str(num_bytes)}),
        warehouse.root.uri,
    )


def test_partitions_split_as_they_grow_and_upsert_rewrites_only_affected_partitions(
    warehouse,
):
    partitioned = with_partition_bytes(warehouse, 20_000)
    for ids in (range(-1000, 1000), range(1000, 3000)):
        commit(
            partitioned,
            *((row_id, sha256(b"%d" % row_id).hexdigest()) for row_id in ids),
        )
        assert (
            max(chunk.size for chunk in partitioned.snapshot().layout(STATE_TABLE))
            <= 40_000
        )
    before = partitioned.snapshot()
    commit(partitioned, (7, "b"))
    assert (
        len(before.layout(STATE_TABLE)) >= 10
        and len(
            set(before.layout(STATE_TABLE))
            ^ set(partitioned.snapshot().layout(STATE_TABLE))
        )
        == 2
    )
    assert dict(partitioned.read(STATE_TABLE).collect()) == dict(
        before.read(STATE_TABLE).collect()
    ) | {7: "b"}
    ordered_ids = [
        row.id
        for start in before.partitions(STATE_TABLE)
        for row in sorted(before.read(STATE_TABLE, [start]).collect())
    ]
    assert ordered_ids == list(range(-1000, 3000))


def test_partition_pruning_by_sort_key_prefix_handles_edge_case_values(warehouse):
    table = Table("odd", STATE_TABLE.columns, sorted_by=("value", "id"))
    values = [
        None,
        "",
        " ",
        "a",
        "a ",
        "a!",
        "a\0",
        "a b",
        "é",
        "\uffff",
        "😀",
        "x" * 200,
        "x" * 200 + "y",
        'q"\\',
    ]
    with with_partition_bytes(warehouse, 50).transaction() as txn:
        txn.replace(
            table,
            make_state_df(
                warehouse,
                *(
                    (row_id, value)
                    for value in values
                    for row_id in (None, -1, 0, 1, 2)
                ),
            ),
        )
    snapshot = warehouse.snapshot()
    for value in values:
        scanned = [
            row.value
            for row in snapshot.read_around(
                table, make_state_df(warehouse, (0, value)).drop("id")
            ).collect()
        ]
        assert scanned.count(value) == 5 and len(scanned) < 30


def test_repeated_appends_are_compacted(warehouse):
    for row_id in range(20):
        with warehouse.transaction() as txn:
            txn.append(
                LOG_TABLE, warehouse.spark.sql(f"SELECT {row_id} AS id, 'a' AS value")
            )
    assert len(warehouse.snapshot().layout(LOG_TABLE)) == 4
    assert bag(warehouse.read(LOG_TABLE)) == Counter(
        (row_id, "a") for row_id in range(20)
    )


def test_empty_append_adds_no_directory_to_layout(warehouse):
    commit(warehouse)
    assert (
        warehouse.snapshot().has(LOG_TABLE)
        and warehouse.snapshot().layout(LOG_TABLE) == []
    )


def test_failed_write_rolls_back_all_tables(warehouse):
    commit(warehouse, (1, "a"))
    with pytest.raises(Exception, match="disk full"), warehouse.transaction() as txn:
        txn.append(LOG_TABLE, make_state_df(warehouse, (2, "b")))
        txn.replace(
            STATE_TABLE,
            make_state_df(warehouse, (2, "b")).withColumn(
                "value", raise_error("disk full")
            ),
        )
    assert (
        bag(warehouse.read(STATE_TABLE))
        == bag(warehouse.read(LOG_TABLE))
        == Counter([(1, "a")])
    )


def test_transaction_fails_on_concurrent_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_txn:
        slow_txn.replace(STATE_TABLE, make_state_df(warehouse, (1, "slow")))
        commit(warehouse, (1, "fast"))
    assert bag(warehouse.read(STATE_TABLE)) == Counter([(1, "fast")])


def test_empty_transaction_commits_nothing(warehouse):
    with warehouse.transaction():
        pass
    assert warehouse.snapshot().version == 0
