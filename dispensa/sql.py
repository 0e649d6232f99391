"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``.sql`` file beside the plan modules computes one query from the raw tables,
registered as views under their table names, in the most direct form: self-joins,
correlated subqueries and calendar joins included. It is an independent statement of
the same result, used to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every reference SQL file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
