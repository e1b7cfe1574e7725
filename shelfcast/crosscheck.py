"""Reference SQL for each job's expected output under the default settings, used to cross-check jobs against DuckDB.

Each statement is a ``.sql`` file next to the code it describes. It can read the input tables and any other
statements it declares as dependencies on a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_job_names() -> list[str]:
    """List the jobs that have reference SQL, excluding the helper statements under ``operators``."""
    return [
        name
        for name, path in _SQL_FILES.items()
        if path.parent.parent.name != "operators"
    ]


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
