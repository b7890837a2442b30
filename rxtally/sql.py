"""Reference SQL for the queries, used to validate their results with DuckDB.

Each `<result>.sql` file is stored next to the code that computes the same result. A file may select
from the input tables and from any other file by name. All files assume the default run date.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file in the package, keyed by result name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def build_duckdb_sql(result_name: str) -> str:
    """Build a self-contained query for `result_name` over views named after the input tables."""
    sql_by_name = definitions()
    dependencies: dict[str, list[str]] = {}
    pending = [result_name]
    while pending:
        name = pending.pop()
        dependencies[name] = [
            dep
            for dep in _RELATION_PATTERN.findall(sql_by_name[name])
            if dep in sql_by_name
        ]
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    ctes = (
        f"{name} AS (\n{sql_by_name[name]}\n)"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {result_name}"
