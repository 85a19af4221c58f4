"""Reference SQL shipped with the library, for checking queries against an independent engine.

Each ``.sql`` file beside a job states in plain SQL (DuckDB dialect, tables as views named after them) what that job
computes. They are written another way than the Spark plans, for tests and audits.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL named ``name`` (a file ``<name>.sql`` in the ``plans`` package)."""
    return (_HERE / "plans" / f"{name}.sql").read_text()
