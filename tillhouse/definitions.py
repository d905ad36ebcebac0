"""Reference SQL definitions of the queries (DuckDB dialect), used as documentation and as an independent check.

Each package has one file per query in ``sql/``. Shared definitions, such as page views or sold order lines, are
common table expressions (CTEs) in ``terms/``; a file declares the ones it depends on in a ``-- uses:`` directive.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(package: str, name: str) -> str:
    """Return a self-contained SQL statement over the input tables that produces the same rows as query ``name``."""
    return wrap_with_ctes(
        files(f"tillhouse.{package}").joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def wrap_with_ctes(statement: str) -> str:
    """Wrap a statement in the CTEs it depends on. A later CTE may shadow a name for the SQL that follows it."""
    for cte_sql in reversed(_resolve_ctes(statement, {}).values()):
        statement = f"WITH\n{cte_sql}SELECT * FROM (\n{statement})\n"
    return statement


def list_defined_queries(package: str) -> list[str]:
    """Return the names of a package's queries that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(f"tillhouse.{package}").joinpath("sql").iterdir()
    )


def _resolve_ctes(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Recursively add the CTEs that ``sql`` depends on to ``resolved``, in dependency order."""
    for line in sql.splitlines():
        for name in (
            line.removeprefix(_USES_DIRECTIVE).split()
            if line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            if name not in resolved:
                cte_sql = (
                    files("tillhouse")
                    .joinpath("terms", f"{name}.sql")
                    .read_text("utf-8")
                )
                _resolve_ctes(cte_sql, resolved)
                resolved[name] = cte_sql
    return resolved
