"""Reference SQL definitions of the queries, for DuckDB with its time zone set to UTC.

Each definition is stored in the ``sql`` directory next to its query. They specify the expected
results and are not optimized for scale. Tests validate the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the input tables."""
    return prepend_definitions(_load_sql_statements()[name])


def prepend_definitions(statement: str) -> str:
    """Prepend the definitions a statement depends on, directly or transitively, as CTEs."""
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_sql_statements() and name not in dependencies:
                collect_dependencies(_load_sql_statements()[name])
                dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
