"""DuckDB SQL reference implementations of the queries, used to independently verify the Spark results.

Each file defines one table as simply as possible, without optimizing for scale. It may reference the
input tables and the tables defined in other files by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_files = (
        file for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL definition exists for the named table."""
    return name in _load_sql_definitions()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named table. The input tables must be registered as views."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_load_sql_definitions()[table]})"
        for table in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    tokens = dict.fromkeys(re.findall(r"\w+", _load_sql_definitions()[name]))
    dependencies = [
        table
        for token in tokens
        if token != name and has_statement(token)
        for table in _resolve_dependency_order(token)
    ]
    return list(dict.fromkeys([*dependencies, name]))
