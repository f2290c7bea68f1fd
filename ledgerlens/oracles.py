"""DuckDB SQL stating what some queries return, used to check the Spark jobs.

Each file in ``operators/sql`` is written independently of the Spark code and
runs over the input tables registered as views under their own names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "operators", "sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
