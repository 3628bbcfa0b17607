"""DuckDB reference implementations of the queries, stored in the ``sql`` folder of each package.

They are written for clarity rather than scale, and the tests compare the Spark jobs against them.
In a statement, ``$name`` is a placeholder for another statement, which is inlined as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def render_statement(name: str) -> str:
    """Return the named SQL statement with its subquery placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", template
    )
