"""Reference SQL for the jobs whose result plain SQL can state.

Each ``plans/sql/<job>.sql`` file computes, in DuckDB's dialect over the landed
tables registered as views under their own names, exactly what the job of that
name returns.  The tests run both and compare them row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
