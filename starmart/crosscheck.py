"""Independent DuckDB reference queries for validating job output.

Each package keeps these queries in its ``sql`` directory, named after the jobs. They are written for readability
rather than scale, and read the raw tables by name. The tests compare every job with its reference query, and users
can do the same on an extract of their own data.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return all reference queries, keyed by name. A query may read another's result as a table of that name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_duckdb_sql(name: str) -> str:
    """Build runnable SQL for the named query, including its transitive dependencies as CTEs."""
    cte_names: list[str] = []

    def add_with_dependencies(query_name: str) -> None:
        for table in _TABLE_REF_PATTERN.findall(statements()[query_name]):
            if table in statements() and table not in cte_names:
                add_with_dependencies(table)
        cte_names.append(query_name)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
