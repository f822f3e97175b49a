"""Reference DuckDB SQL definitions that the tests use to validate each Spark job's output.

Each definition is a ``sql/<name>.sql`` file next to the job's code. It assumes the default dates
and options, and favours readability over performance. It references warehouse tables by name, as
well as any other definitions listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("shelfshift.plans", "shelfshift.streaming")


def _read_sql(name: str) -> str:
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL definition of {name}")


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql, resolved = _read_sql(name), {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {name: sql}


def definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
