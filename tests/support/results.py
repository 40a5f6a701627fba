"""Helpers for comparing results as multisets of plain Python rows."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq

from flawmap.sources.archive import SCHEMAS


def dicts(frame):
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return frame.toArrow().to_pylist()


def bag(frame):
    """Collect a DataFrame as a multiset of row tuples."""
    return to_multiset(dicts(frame))


def to_multiset(rows):
    return Counter(
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = expected - actual
    unexpected = actual - expected
    assert not missing and not unexpected, (
        f"{missing.total()} rows are missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} are not expected, such as {list(unexpected)[:3]}"
    )


def read_distinct_rows(folder, table):
    """Read an archive table and deduplicate its rows."""
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return list({repr(row): row for row in rows}.values())


def run_sql(folder, statement):
    """Run a DuckDB statement against an archive and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
            )
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]
