"""Reference implementations of the queries in DuckDB SQL.

Each package keeps these statements in its `sql` folder. They favour clarity over speed, and the
tests compare the Spark results against them. A statement may select from another by its file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_statement_names() -> set[str]:
    """Return all statement names. A query's reference statement has the same name as the query."""
    return set(_load_statements())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Map the statement and each of its transitive dependencies to their direct dependencies."""
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    graph = {name: [source for source in sources if source in _load_statements()]}
    for source in graph[name]:
        graph |= _resolve_dependencies(source)
    return graph


def build_standalone_sql(name: str) -> str:
    """Inline the named statement's dependencies as CTEs so that it reads only the input tables."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
