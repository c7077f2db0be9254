"""Compare a Spark result with a DuckDB statement over the same Parquet exports."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

EXPORT_TABLES = ("crm_customers", "billing_orders", "support_tickets")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _canon(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    return ("s", str(v))


def _sort_key(row):
    out = []
    for c in row:
        if c[0] == "n":
            out.append(("n", round(c[1], 3)))
        else:
            out.append(c)
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def compare(spark_df, folder: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows as readable messages (empty when equal)."""
    problems = []
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    s_rows = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_canon(v) for v in r) for r in d_rows]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    s_rows.sort(key=_sort_key)
    d_rows.sort(key=_sort_key)
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark={a}\n  sql  ={b}")
            if len(problems) > 5:
                break
    return problems
