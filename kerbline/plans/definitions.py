"""Reference implementations of each job in plain DuckDB SQL.

Tests compare job results against the queries in `sql/`, which favour clarity over speed and share no code
with the jobs. A query can select from the input tables or from any other SQL file by name.
`${name}` inlines that file's SQL, so a step can be reused on different input.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources

_INCLUDE = re.compile(r"\$\{(\w+)\}")
_SOURCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_statements() -> dict[str, str]:
    """Load the contents of every SQL file, keyed by file stem."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named result, with its transitive dependencies as CTEs."""
    statements = load_sql_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements.keys() & set(_SOURCE.findall(statements[current]))
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INCLUDE.sub(lambda match: "\n" + statements[match[1]], query)
