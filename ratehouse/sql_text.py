"""Reference SQL for the queries, in the DuckDB dialect.

Each statement is in the `sql` directory next to its query. They are written for clarity rather than speed, and the
tests compare the Spark results against them. A `{{name}}` placeholder expands to the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )
