"""Plain SQL statements of the reports that SQL over the tables can state.

Each ``sql/{report}.sql`` computes the same rows as ``reports.{report}``, in
DuckDB's dialect, over views named after the tables: an independent statement
of what the report returns. The tests run both and compare them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def report_sql() -> dict[str, str]:
    """Report name to its SQL statement."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
