"""Reference SQL for the named jobs, one ``sql/<job>.sql`` file per job.

Each statement states in plain SQL (DuckDB dialect, input tables as views under
their names) what the job of the same name returns, and serves as an independent
check of the Spark plans.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
                out[name[:-4]] = handle.read()
    return out
