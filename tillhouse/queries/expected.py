"""The expected result of each query, as DuckDB SQL over views named after the raw tables.

Each `NAME.sql` file contains one SELECT. An optional first line `-- uses: a, b` lists the files it
depends on, which are included as common table expressions (CTEs).
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*_sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has expected-result SQL. Approximations, models and graph algorithms do not."""
    return name in _files()


def load_expected_sql(name: str) -> str:
    """Load a query's expected-result SQL with its dependencies resolved."""
    return resolve_sql_dependencies(_files()[name].read_text(encoding="utf-8"))


def resolve_sql_dependencies(select_sql: str) -> str:
    """Build a complete statement from a SELECT by recursively adding its `-- uses:` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = re.match(r"-- uses: (.*)", sql)
        for name in uses_match[1].split(", ") if uses_match else ():
            if name not in ctes:
                dependency_sql = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    collect_dependencies(select_sql)
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in {**ctes, "expected": select_sql}.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM expected"
