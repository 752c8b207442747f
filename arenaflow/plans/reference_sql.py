"""DuckDB statements that restate some jobs independently of Spark, used to test them.

Each statement lives in a ``.sql`` file next to this module, named after the job it restates,
and reads the raw tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
