"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in `sql/` is named after the job it describes and reads the
tables as views named `txn_log`, `category_log`, `total_log` and
`legacy_txn`. The test suite runs them to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    folder = resources.files("acctflow.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
