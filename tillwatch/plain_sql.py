"""DuckDB reference queries that tests use to verify jobs with exact results.

Each statement is named after its job and stored in the adjacent ``sql`` directory. A ``${name}``
placeholder expands to the statement or expression in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Check whether the named job has a reference SQL statement."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders. It queries views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
