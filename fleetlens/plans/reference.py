"""Reference SQL for DuckDB, kept beside the jobs it checks.

Each ``sql/NAME.sql`` states independently what the job ``NAME`` returns,
over views named after the collected tables.  Shared pieces such as the
typed log entries live in their own file and are spliced in where a query
names them in braces: ``{_entries}`` splices ``sql/_entries.sql``.
Shared pieces start with an underscore and are not jobs themselves.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _shared() -> list[str]:
    return sorted(fn[:-4] for fn in os.listdir(SQL_DIR)
                  if fn.startswith("_") and fn.endswith(".sql"))


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The DuckDB query for job ``name`` with shared pieces spliced in."""
    text = _read(name)
    shared = _shared()
    changed = True
    while changed:
        changed = False
        for piece in shared:
            marker = "{" + piece + "}"
            if marker in text:
                text = text.replace(marker, _read(piece))
                changed = True
    return text


def reference_names() -> list[str]:
    """Jobs that have a reference query."""
    names = []
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql") and not fn.startswith("_"):
            names.append(fn[:-4])
    return names
