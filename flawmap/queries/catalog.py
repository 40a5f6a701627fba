"""Registry of all queries by name, with equivalent reference SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from flawmap.queries import (
    dictionary,
    estimates,
    feeds,
    items,
    packages,
    products,
    ranges,
    revisions,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        updates,
        feeds,
        items,
        revisions,
        ranges,
        dictionary,
        products,
        packages,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL = files("flawmap.queries") / "sql"


def with_definitions(statement: str) -> str:
    """Build a complete DuckDB query by prepending the shared definitions in `sql/definitions.sql` to a statement."""
    definitions = (_SQL / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{statement})"


def get_equivalent_sql(name: str) -> str | None:
    """Return DuckDB SQL over the archive tables that yields the same rows as the named query, or None if it has none.

    The SQL is written for clarity rather than speed, and shares no code with the query.
    """
    sql_path = _SQL / f"{name}.sql"
    return (
        with_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
