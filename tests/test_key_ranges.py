"""Test range partitioning: assigning rows to key ranges and computing split points."""

from collections import Counter
from unittest.mock import patch

import pytest

from flawmap.distributed import key_ranges
from flawmap.distributed.key_ranges import compute_split_points, with_range_index
from tests.support.results import bag


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 64, 65, 1000])
def test_range_index_is_correct_and_uses_whole_stage_codegen(spark, count):
    lower_bounds = ["", *(f"{3 * i:04} " for i in range(1, count))]
    df = spark.range(3100).selectExpr("id", "format_string('%04d', id) AS text")
    indexed_df = with_range_index(df, "place", ["text"], lower_bounds).drop("text")
    assert bag(indexed_df) == Counter((i, min(i // 3, count - 1)) for i in range(3100))
    assert all(
        "*(1)" in line
        for line in indexed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )


def test_computes_balanced_split_points_without_shuffling_every_key(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr("md5(string(id)) AS text")
    with patch.object(key_ranges, "scan", wraps=key_ranges.scan) as scan_spy:
        split_points = compute_split_points(df, ["text"], 4)
    assert scan_spy.call_args.args[0].count() < 5000
    range_sizes = (
        with_range_index(df, "place", ["text"], ["", *sorted(split_points)])
        .groupBy("place")
        .count()
        .collect()
    )
    assert [size for _, size in range_sizes] == pytest.approx([50_000] * 4, rel=0.02)
