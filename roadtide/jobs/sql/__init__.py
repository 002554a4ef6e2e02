"""Brute-force reference implementations of the jobs in plain DuckDB SQL, for small datasets.

The tests compare each job's output with its reference query. Each `.sql` file contains one
SELECT, which references the raw tables and other files by name.
"""

import re
from pathlib import Path

FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*.sql"))}


def steps(name: str) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies, by name, in topological order."""
    sql = FILES[name].read_text()
    dependencies: dict[str, str] = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if table_name in FILES:
            dependencies |= steps(table_name)
    return dependencies | {name: sql}


def statement(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in steps(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
