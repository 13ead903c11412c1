"""Reference DuckDB SQL that defines each query's expected result independently of its Spark code.

The statements are stored in each package's ``sql`` folder, one per file, and the tests compare
query results against them. A file may reference other files by name if it declares them as
dependencies in a comment line that starts with ``-- uses:``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def has_statement(name: str) -> bool:
    return name in _load_statements()


def statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = (
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    )
    dependencies = [
        dep.strip()
        for line in uses_lines
        for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [
                cte_name
                for dep in dependencies
                for cte_name in _resolve_dependencies(dep)
            ]
            + [name]
        )
    )
