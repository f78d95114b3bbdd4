"""Reference SQL queries that specify the expected output of each job.

Each spec is stored in the ``sql`` directory next to its job and is written for DuckDB, over views
named after the input tables. Specs share no code with the jobs, so they serve as an independent
check. A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_spec_names() -> set[str]:
    """Return the names of all SQL specs, including job queries and shared fragments."""
    return set(_SQL_FILES)


def load_sql_spec(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_spec(match[1]), template)
