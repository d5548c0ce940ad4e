"""Equivalent DuckDB queries, stored next to the jobs to validate their output independently."""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_equivalent_sql() -> dict[str, str]:
    """Load the query for each job that has one. Queries use views named after the Parquet files."""
    return {
        path.stem: expand_includes(path.read_text("utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def expand_includes(statement: str) -> str:
    """Replace each ``${name}`` with the CTEs in the shared SQL file of that name."""

    def load_include(match: re.Match) -> str:
        path = _PACKAGE_DIR / "plans" / "sql" / "shared" / f"{match[1]}.sql"
        return expand_includes(path.read_text("utf-8").strip())

    return _INCLUDE_PATTERN.sub(load_include, statement)
