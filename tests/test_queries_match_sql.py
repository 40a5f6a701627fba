"""Check that each query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from flawmap.queries.catalog import QUERIES, get_equivalent_sql
from tests.support.results import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if get_equivalent_sql(name)]
)
@pytest.mark.parametrize("archive", ["sample", "odd", "empty"])
def test_query_matches_equivalent_sql(answer, archives, query, archive):
    expected = run_sql(archives[archive], get_equivalent_sql(query))
    actual = answer(query, archive)
    assert_same_rows(actual, expected)
    if archive != "empty":
        assert list(actual[0]) == list(expected[0])
