"""Reference SQL of the jobs, in DuckDB's dialect, used to test them.

Each ``sql/<job>.sql`` file states what the job of that name returns over the input
tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
