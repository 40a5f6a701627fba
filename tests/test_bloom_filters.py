"""Tests that Bloom filters drop most rows before a shuffle when keys are too large to broadcast. All data is synthetic."""

from collections import Counter

import pytest

from flawmap.distributed.bloom_filters import split_by_bloom_filter
from flawmap.distributed.broadcasts import (
    MAX_BROADCAST_BYTES_SETTING,
    anti_join,
    prefilter_by_keys,
    split_by_possible_match,
)
from flawmap.plans.cves import apply_items, read_stored_cves
from flawmap.session import derive_session
from flawmap.storage.tables import VULNERABLE_CPES
from flawmap.storage.warehouse import Warehouse
from tests.support import frames
from tests.support.records import item, match, name, slots
from tests.support.results import bag


@pytest.mark.parametrize("max_bytes, most_passing", [(1 << 20, 0.003), (9000, 0.3)])
def test_no_false_negatives_and_few_false_positives(spark, max_bytes, most_passing):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), max_bytes
    )
    candidate_ids, unmatched_ids = (
        df.toArrow()["id"].to_pylist() for df in (candidates_df, unmatched_df)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(100_000))
    assert (
        all(number % 10 for number in unmatched_ids)
        and len(unmatched_ids) > (1 - most_passing) * 90_000
    )


def test_supports_composite_keys_mismatched_types_nulls_and_duplicates(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 1, "x"),
        ("b", 1, "y"),
        ("a", 2**40, "z"),
        (None, 1, "n"),
    ]
    df = spark.createDataFrame(rows, "name string, number bigint, other string")
    keys_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b")], "number int, name string"
    )
    assert list(map(bag, split_by_bloom_filter(df, keys_df, 1000))) == [
        Counter(rows[:2]),
        Counter(rows[2:]),
    ]
    assert list(map(bag, split_by_bloom_filter(df, keys_df.limit(0), 1000))) == [
        Counter(),
        Counter(rows),
    ]


@pytest.mark.parametrize("limit", [-1, 0, 500])
def test_all_rows_are_candidates_when_filter_exceeds_limit(spark, limit):
    session = derive_session(spark, {MAX_BROADCAST_BYTES_SETTING: str(limit)})
    assert [
        df.count()
        for df in split_by_possible_match(session.range(5000), session.range(1000))
    ] == [5000, 0]


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(spark):
    session = derive_session(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "4000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    filtered_df = prefilter_by_keys(
        session.range(100_000), session.range(0, 100_000, 100)
    )
    assert 1000 <= filtered_df.count() < 1400
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("limit", [0, 1000, 1 << 20])
def test_anti_join_is_exact_for_any_broadcast_limit(spark, limit):
    session = derive_session(spark, {MAX_BROADCAST_BYTES_SETTING: str(limit)})
    df = session.range(6000).selectExpr("'text' AS other", "nullif(id DIV 2, 0) AS id")
    unmatched_df = anti_join(df, session.range(0, 3000, 3)).select("id")
    assert bag(unmatched_df) == Counter(
        {(number or None,): 2 for number in range(3000) if number % 3 or not number}
    )


def test_backlog_too_large_to_broadcast_prefilters_stored_cves(spark, tmp_path):
    warehouse = Warehouse(
        derive_session(spark, {MAX_BROADCAST_BYTES_SETTING: "300"}), str(tmp_path)
    )
    for day, stride in ((1, 1), (2, 10)):
        revisions = (
            item(f"C{n}", day, match(name(f"p{n}"), end_including=str(3 - day)))
            for n in range(0, 400, stride)
        )
        with warehouse.transaction() as txn:
            apply_items(txn, backlog_df := frames.items(warehouse.spark, *revisions))
    assert 40 <= read_stored_cves(warehouse.snapshot(), backlog_df).count() < 45
    expected = Counter(slots(f"p{n}", end="2" if n % 10 else "1") for n in range(400))
    assert bag(warehouse.read(VULNERABLE_CPES)) == expected
