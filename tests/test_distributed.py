"""Test distributed primitives against brute-force references and check their load balance under key skew."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from flawmap.distributed import overlaps
from flawmap.distributed.checkpoints import (
    materialize,
    materialize_and_count,
    get_checkpoint_dir,
)
from flawmap.distributed.graphs import connected_components, resolve_chains
from flawmap.distributed.intervals import count_covering_intervals, into_blocks
from flawmap.distributed.overlaps import link_by_two_shared_elements, find_similar_sets
from flawmap.distributed.rows import lookup_join
from flawmap.distributed.scans import (
    MIN_SLICE_ROWS_SETTING,
    count_before,
    max_before,
    min_before,
    scan,
    sum_before,
)
from flawmap.session import derive_session
from tests.support.results import bag

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_checkpoint_dir_comes_from_session_config(spark):
    materialize(spark.range(1))
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_small_checkpoint_has_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    materialized_df = materialize(spark.range(0, 1000, 1, 3 * parallelism))
    assert (
        materialized_df.rdd.getNumPartitions() <= max(parallelism, 2)
        and materialized_df.count() == 1000
    )


def test_materialize_and_count_needs_no_extra_job(spark):
    spark.sparkContext.setJobGroup("pinning", "")
    assert materialize_and_count(spark.range(1000).where("id % 4 = 0"))[1] == 250
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("pinning")) == 1
    grouped_df = spark.range(1000).groupBy(col("id") % 7).count()
    empty_dfs = [spark.range(9).where("id > 9").distinct(), grouped_df.limit(0)]
    assert [materialize_and_count(df)[1] for df in (grouped_df, *empty_dfs)] == [
        7,
        0,
        0,
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_derived_session_inherits_config_without_modifying_parent(strained_spark):
    strained_spark._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    derived = derive_session(strained_spark, {"spark.sql.shuffle.partitions": "3"})
    assert derived.conf.get(MIN_SLICE_ROWS_SETTING) == strained_spark.conf.get(
        MIN_SLICE_ROWS_SETTING
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (derived, strained_spark)
    ] == ["3", "8"]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_rows", [1, 40, 10_000])
def test_scan_matches_sequential_loop_for_any_slice_size(spark, descending, slice_rows):
    rng = random.Random(2)
    groups = ["hot"] * 6 + [None] * 3 + ["", "a", "z"]
    rows = [
        (rng.choice(groups), position, rng.choice([None, *range(-50, 50)]))
        for position in range(600)
    ]
    expected, seen = [], defaultdict(list)
    for group, position, value in reversed(rows) if descending else rows:
        preceding = [x for x in seen[group] if x is not None]
        aggs = (
            len(seen[group]),
            sum(preceding),
            min(preceding, default=None),
            max(preceding, default=None),
        )
        expected.append((group, position, value, *aggs))
        seen[group].append(value)

    session = derive_session(spark, {MIN_SLICE_ROWS_SETTING: str(slice_rows)})
    aggs = {
        "n": count_before(),
        "sum": sum_before("value"),
        "min": min_before("value"),
        "max": max_before("value"),
    }
    df = session.createDataFrame(rows, "group string, place int, value int")
    assert bag(scan(df, ["group"], ["place"], descending, **aggs)) == Counter(expected)


def test_scan_splits_skewed_group_across_partitions(spark):
    conf = {
        MIN_SLICE_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "24",
        **NO_COALESCE_CONF,
    }
    df = (
        derive_session(spark, conf)
        .range(60_000)
        .selectExpr("if(id % 3 = 0, -1, id DIV 9) AS group", "id")
    )
    scanned_df = scan(df, ["group"], ["id"], before=count_before())
    partition_stats = (
        scanned_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("before"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 6_000
    assert max(row[2] for row in partition_stats) == 19_999


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = (
        derive_session(spark, conf)
        .range(0, 90_000, 1, 8)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def line(strained_spark):
    rng = random.Random(3)
    points = [(rng.choice("aab"), rng.randrange(60), i) for i in range(150)]
    intervals = [
        (rng.choice("aac"), rng.randrange(60), rng.randrange(70), i) for i in range(150)
    ]
    expected_pairs = [
        (point_id, interval_id)
        for group, position, point_id in points
        for interval_group, start, end, interval_id in intervals
        if group == interval_group and start <= position < end
    ]
    return (
        strained_spark.createDataFrame(
            points, "group string, position int, point_id int"
        ),
        strained_spark.createDataFrame(
            intervals, "group string, opens int, closes int, span_id int"
        ),
        expected_pairs,
    )


def test_counts_intervals_covering_each_point(line):
    points_df, intervals_df, expected_pairs = line
    counts = Counter(point_id for point_id, _ in expected_pairs)
    result_df = count_covering_intervals(
        points_df, ["group"], depth=intervals_df
    ).select("point_id", "depth")
    assert bag(result_df) == Counter(
        (point_id, counts[point_id]) for point_id in range(150)
    )


def test_point_and_covering_interval_share_exactly_one_block(line):
    points_df, intervals_df, expected_pairs = line
    point_blocks, interval_blocks = into_blocks(points_df, intervals_df, ["group"])
    assert bag(
        point_blocks.join(interval_blocks, ["group", "block"]).select(
            "point_id", "span_id"
        )
    ) == Counter(expected_pairs)


def components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def test_finds_connected_components_spanning_partitions(spark):
    rng = random.Random(4)
    chain = [f"c{i}" for i in rng.sample(range(200), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"s{i}") for i in range(100)),
        ("loop", "loop"),
    ]
    edges += [
        (f"～{rng.randrange(60)}", f"\U0001f600{rng.randrange(60)}") for _ in range(60)
    ]
    edges_df = derive_session(spark, NO_COALESCE_CONF).createDataFrame(
        edges, "a string, b string"
    )
    for edges_per_task in (60, 1000):
        assert bag(connected_components(edges_df, edges_per_task)) == Counter(
            components(edges).items()
        )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(70)]
    cycles = [
        ("self", "self"),
        ("tail", "r0"),
        *((f"r{i}", f"r{(i + 1) % 4}") for i in range(4)),
    ]
    expected = [(node, "n70", 70 - hops) for hops, (node, _) in enumerate(chain)] + [
        (n, None, None) for n, _ in cycles
    ]
    assert bag(
        resolve_chains(spark.createDataFrame(chain + cycles, "a string, b string"))
    ) == Counter(expected)


def random_sets(seed, num_sets, num_elements, max_size):
    rng = random.Random(seed)
    pool = [f"e{i}" for i in range(num_elements)]
    return {
        f"o{i}": set(rng.sample(pool, rng.randint(1, max_size)))
        for i in range(num_sets)
    }


def members(spark, sets):
    return spark.createDataFrame(
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        "a string, b string",
    )


@pytest.mark.parametrize(
    "sets", [random_sets(5, 80, 30, 3), random_sets(6, 25, 150, 14)]
)
def test_links_connect_sets_with_two_shared_elements(spark, sets):
    expected = components(
        (a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 2
    )
    assert (
        expected
        and components(link_by_two_shared_elements(members(spark, sets)).collect())
        == expected
    )


def all_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    min_jaccard = float(threshold)
    return Counter(
        (a, b, shared, shared / union)
        for a, b, shared, union in pairs
        if shared / union >= min_jaccard
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force(strained_spark, threshold):
    sets = random_sets(7, 120, 12, 9)
    assert bag(
        find_similar_sets(members(strained_spark, sets), threshold)
    ) == all_similar_pairs(sets, threshold)


def test_elements_common_to_all_sets_do_not_cause_pair_explosion(spark):
    """A self-join on either common element would produce over a billion rows."""
    elements_expr = (
        "explode(array('common1', 'common2', concat('own1-', id), concat('own2-', id)))"
    )
    df = spark.range(50_000).selectExpr("string(id)", elements_expr)
    assert link_by_two_shared_elements(df).count() == 50_000
    assert find_similar_sets(df, Fraction(1, 2)).isEmpty()


def test_finds_all_similar_pairs_with_frequent_elements_and_duplicate_sets(spark):
    sets = {
        set_id: elements
        for set_id, elements in random_sets(8, 1500, 24, 9).items()
        if len(elements) > 4
    }
    sets |= {f"twin{i}": {"x", "y"} for i in range(300)}
    sets |= {
        f"{set_id}-twin{i}": sets[set_id]
        for set_id in sorted(sets)[:3]
        for i in range(99)
    }
    assert bag(
        find_similar_sets(members(spark, sets), Fraction(1, 2))
    ) == all_similar_pairs(sets, Fraction(1, 2))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2)])
def test_finds_similar_sets_above_and_below_element_pairing_limit(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(overlaps, "_TILE_ROWS", 25)
    monkeypatch.setattr(overlaps, "_MAX_PAIRED_ELEMENTS", 3)
    sets = random_sets(9, 300, 16, 12)
    assert bag(find_similar_sets(members(spark, sets), threshold)) == all_similar_pairs(
        sets, threshold
    )
