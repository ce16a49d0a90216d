"""Load the DuckDB queries, stored alongside the jobs, that define each job's expected output."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_expected_sql(name: str) -> str:
    """Load the named query, recursively expanding each ``{{other}}`` placeholder with the SQL file of that name.

    Files prefixed with an underscore are fragments shared by several queries.
    """
    statement = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_expected_sql(match[1])})", statement
    )
