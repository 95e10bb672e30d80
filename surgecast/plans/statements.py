"""DuckDB reference statements that define the expected query results independently of Spark."""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _find_dependencies(sql: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & _load_sql_files().keys()
    )


def list_statement_names() -> list[str]:
    """Return the names of all statements, including helpers."""
    return sorted(_load_sql_files())


def inline_dependencies(sql: str) -> str:
    """Inline referenced statements as CTEs so the SQL depends only on the input tables."""
    graph, pending = {}, _find_dependencies(sql)
    while pending:
        name = pending.pop()
        graph[name] = _find_dependencies(_load_sql_files()[name])
        pending.extend(graph[name])
    ctes = [
        f"{name} AS (\n{_load_sql_files()[name]}\n)"
        for name in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def build_statement(name: str) -> str:
    """Return the named statement, ready to run against views named after the input tables."""
    return inline_dependencies(_load_sql_files()[name])
