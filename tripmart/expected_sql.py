"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to compute expected results.

Each package keeps its statements in a ``sql`` directory, one file per result. Statements reference the tables in a
data directory by name, and other statements' results with ``${name}`` placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the library's SQL files and those in ``extra_dirs``, keyed by result name."""
    sql_dirs = [*sorted(Path(__file__).parent.glob("*/sql")), *extra_dirs]
    return {
        path.stem: path
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }


def statement(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Return the SQL for the result ``name``, with placeholders recursively inlined as subqueries."""
    files = find_sql_files() if files is None else files
    template = files[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1], files)})", template
    )
