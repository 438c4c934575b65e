"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs as ``<job>.sql`` files.

Each statement reads views named like the input tables.  Jobs whose result depends on Python regular
expressions over file text have none; tests check those against a direct Python computation instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
