from collections import Counter

import pytest

from flawmap.operators.packages import flag_packages
from flawmap.operators.ranges import (
    apply_range_changes,
    select_closed_ranges,
    merge_overlapping,
    diff_ranges,
    vulnerable_ranges,
)
from flawmap.sources.archive import read_stored_entries, read_table
from tests.support import frames
from tests.support.records import slots
from tests.support.results import bag


def test_pruning_keeps_ties_and_overlaps_and_drops_subsumed_and_open_ended_ranges(
    spark,
):
    expected = [
        slots(end="1.10", end_excluded=True),
        slots(end="1.10"),
        slots(end="1.10.0"),
        slots(start="1.10", end="1.10"),
        slots(start="1.5", end="2.0", end_excluded=True),
        slots(start="1.0", end="1.0", target_sw="android"),
        slots("other", "1.0", "3.0"),
        slots("other", "1.5", "2.0"),
    ]
    pruned = [
        slots(end="1.9"),
        slots(start="1.10rc1", end="1.10rc1"),
        slots(start="3.0"),
        slots(),
        expected[4],
    ]
    assert bag(
        vulnerable_ranges(frames.make_ranges_df(spark, *expected, *pruned))
    ) == Counter(expected)


def test_ranges_merge_only_when_overlapping_or_touching_at_an_inclusive_bound(spark):
    ranges = frames.make_ranges_df(
        spark,
        slots(end="1", start_excluded=True, end_excluded=True),
        slots(start="1.0", end="2.0", end_excluded=True),
        slots(start="1.5", end="2", end_excluded=True),
        slots(start="2", end="3", start_excluded=True),
        slots(start="3.1", end="3.1"),
        slots(start="9", end="1"),
    )
    expected = [
        (*slots(end="2", end_excluded=True), 3),
        (*slots(start="2", end="3", start_excluded=True), 1),
        (*slots(start="3.1", end="3.1"), 1),
    ]
    assert bag(merge_overlapping(ranges)) == Counter(expected)


@pytest.mark.parametrize("simplify", [vulnerable_ranges, merge_overlapping])
def test_simplified_ranges_flag_the_same_packages(spark, archives, simplify):
    packages = read_table(spark, archives["odd"], "package_versions")
    entries = read_stored_entries(spark, archives["odd"])
    assert bag(flag_packages(packages, simplify(entries))) == bag(
        flag_packages(packages, select_closed_ranges(entries))
    )


def test_apply_range_changes_is_idempotent(spark):
    before = frames.make_ranges_df(spark, slots(end="1"), slots("other", end="1"))
    after = frames.make_ranges_df(spark, slots(end="2"), slots("other", end="1"))
    changes = diff_ranges(before, after)
    applied_once = apply_range_changes(before, changes)
    assert bag(changes) == Counter(
        [(*slots(end="1"), "removed"), (*slots(end="2"), "added")]
    )
    assert (
        bag(applied_once)
        == bag(apply_range_changes(applied_once, changes))
        == bag(after)
    )
