"""Reference SQL for DuckDB, one file per query in ``plans/sql``.

Each file states in plain SQL what a query returns, over views named like the source
tables.  Tests run the SQL and the Spark query on the same tables and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query that has one."""
    folder = resources.files("rowaudit.plans") / "sql"
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
