"""SQL equivalents of the queries, to run in DuckDB over views named after the input tables."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has a SQL equivalent."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the query's SQL, including the dependencies on its ``-- uses:`` line as CTEs.

    A ``-- reruns: A with B for T as C`` directive adds a CTE ``C`` that runs statement ``A`` with
    ``B`` substituted for the input table ``T``.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    reruns = re.findall(
        r"^-- reruns: (\w+) with (\w+) for (\w+) as (\w+)$", sql, re.MULTILINE
    )
    for query_name, replacement, table, cte_name in reruns:
        ctes[cte_name] = (
            f"WITH {table} AS (FROM {replacement})\nFROM ({build_statement(query_name)})"
        )
    return ctes | {name: sql}
