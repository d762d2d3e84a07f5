"""Look up queries and their SQL definitions by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from meterloom.queries import (
    accounts,
    cleaning,
    files,
    history,
    models,
    portfolio,
    reports,
    streams,
    tracing,
    usage,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        files,
        cleaning,
        usage,
        accounts,
        reports,
        history,
        portfolio,
        models,
        streams,
        tracing,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_sql_definition(name: str) -> str:
    """Return a single DuckDB statement that computes the query from the input tables, with default settings.

    The SQL favours readability over performance. Each file declares its dependencies in
    a ``-- uses:`` line, and they are prepended as common table expressions.
    """
    sql_by_cte: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in (
                    line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                ):
                    add_cte(dependency)
        sql_by_cte.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_cte.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
