"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["loan_snapshots", "ledger_entries", "manager_kpi_sheet", "manager_registry", "sales_areas",
          "provinces", "pos_outlets", "metric_catalog", "report_layout", "account_rules"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), f"{c}: {a} != {b} in {g} vs {e}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {e}"
