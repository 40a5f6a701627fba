"""Tests for the physical plan properties that the library's performance depends on."""

import re

from flawmap.distributed.broadcasts import (
    MAX_BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    prefilter_by_keys,
)
from flawmap.operators.screening import validate_feed_files
from flawmap.queries import estimates, items, products, ranges
from flawmap.session import derive_session
from flawmap.sources.archive import read_cve_items, read_table


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_cve_match_set_prunes_columns_and_parses_each_name_once(spark, archives):
    plan = explain_plan(items.cve_match_set(spark, archives["large"]))
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert not re.search("summary|severity|assigner|children|negate", read_schema)
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_feed_validation_avoids_shuffle_and_skips_descriptions(spark, archives):
    plan = explain_plan(
        validate_feed_files(read_table(spark, archives["sample"], "cve_feed_files"))
    )
    assert "Exchange" not in plan and plan.count("from_json") == 2


def test_filters_are_pushed_down_to_scan_of_repartitioned_table(spark, archives):
    assert "GreaterThan(fetch_id,7)" in explain_plan(
        read_cve_items(spark, archives["large"]).where("fetch_id > 7")
    )


def test_version_comparison_filter_computes_each_key_once(spark, archives):
    plan = explain_plan(ranges.empty_ranges(spark, archives["sample"]))
    assert plan.count("regexp_extract_all") == 2 and plan.count("from_json") == 1


def test_top_products_are_limited_before_the_shuffle(spark, archives):
    assert "row_number(), 10, Partial" in explain_plan(
        products.top_products_by_year(spark, archives["sample"])
    )


def test_hot_products_are_shuffled_by_item_and_not_by_match(spark, archives):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\), ENSURE",
        explain_plan(estimates.approx_hot_products(spark, archives["sample"])),
    )
    assert [re.sub(r"#\d+L?", "", key) for key in shuffle_keys] == [
        "item_id, products, 8"
    ]


def test_keys_are_broadcast_only_below_the_size_limit(spark):
    session = derive_session(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    df = session.range(10_000)
    few_keys = session.range(10)
    many_keys = session.range(1_000)
    assert "BroadcastHashJoin" in explain_plan(
        df.join(broadcast_if_small(few_keys), "id")
    )
    assert "Broadcast" not in explain_plan(df.join(broadcast_if_small(many_keys), "id"))
    exact, approx, unfiltered = (
        prefilter_by_keys(df, keys).count()
        for keys in (few_keys, many_keys, session.range(5_000))
    )
    assert (exact, unfiltered) == (10, 10_000) and 1_000 <= approx < 3_000
