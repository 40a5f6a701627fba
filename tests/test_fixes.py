"""Test the fix timeline on skewed synthetic data: one product shipped by many repositories and affected by many CVEs."""

from collections import Counter

from flawmap.distributed.rows import TASK_ROWS_SETTING
from flawmap.operators.fixes import build_fix_timeline
from flawmap.operators.ranges import explode_entries
from flawmap.session import derive_session
from tests.support import frames
from tests.support.groupings import rows_per_task
from tests.support.records import day, slots
from tests.support.results import bag


def test_repo_cve_aggregation_has_bounded_rows_per_task(spark):
    session = derive_session(spark, {TASK_ROWS_SETTING: "500"})
    package_rows = [
        (n, f"r{n // 8}", "tool", str(n % 8), "acme", "tool", day(n % 8))
        for n in range(160)
    ]
    cves_df = frames.make_cves_df(
        session, *((f"C{n}", 1, slots(end=str(n % 8))) for n in range(400))
    )
    with rows_per_task("repo", "cpe_vendor", "cpe_product", "cve_id") as task_sizes:
        timeline_df = build_fix_timeline(
            frames.make_table_df(session, "package_versions", package_rows),
            explode_entries(cves_df),
        )
    assert sum(task_sizes) > 10_000 and max(task_sizes) < 1200

    fixes = [
        *((day(version), str(version), version * 86_400) for version in range(1, 8)),
        (None, None, None),
    ]
    expected = [
        (f"r{repo}", "acme", "tool", f"C{n}", day(0), *fixes[n % 8])
        for repo in range(20)
        for n in range(400)
    ]
    assert bag(timeline_df) == Counter(expected)
