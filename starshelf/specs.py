"""Unoptimized DuckDB reference SQL that defines each query's expected result.

Each statement is named after its query and stored in the adjacent ``sql`` directory. Tests compare
the results of the two. All statements can use the shared definitions in ``sql/definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _statement_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{query.__name__}.sql"


def has_sql(query: Callable) -> bool:
    """Return whether the query has a reference SQL file."""
    return _statement_file(query).is_file()


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions so ``statement`` can run against views of the input tables."""
    definitions = (files(__package__) / "sql" / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def sql_for(query: Callable) -> str:
    """Return the query's reference SQL, including the shared definitions."""
    return with_definitions(_statement_file(query).read_text(encoding="utf-8"))
