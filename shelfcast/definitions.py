"""Reference implementations of the jobs in DuckDB SQL.

The queries live in the `sql` directories next to the jobs, one file per result. They favour
readability over scalability, and the tests compare job output against them. A query may select
from the input tables and from other queries, which it references by file name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return all queries by name, each with its dependencies inlined as CTEs so that it runs standalone."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }
    dependencies = {
        name: set(TABLE_REFERENCE_PATTERN.findall(sql)) & queries.keys()
        for name, sql in queries.items()
    }
    ctes_by_query: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        ctes_by_query[name] = [
            *dict.fromkeys(
                cte for dep in sorted(dependencies[name]) for cte in ctes_by_query[dep]
            ),
            name,
        ]
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in ctes)
        + f"\nSELECT * FROM {name}"
        for name, ctes in ctes_by_query.items()
    }
