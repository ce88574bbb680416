"""Run reference SQL in DuckDB over the raw Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from questline.schemas import RAW_TABLES


def run_reference(sql: str, raw_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date, dt.datetime)):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(v) if v is not None else "") for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, raw_dir: str) -> list[str]:
    """Differences between the Spark frame and the reference SQL (empty when equal)."""
    cols, ref_rows = run_reference(sql, raw_dir)
    problems = []
    if sorted(cols) != sorted(spark_df.columns):
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = sorted(([_norm(v) for v in r] for r in spark_df.select(*cols).collect()), key=_sort_key)
    want = sorted(([_norm(v) for v in r] for r in ref_rows), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} sql={len(want)}")
        return problems
    for g, w in zip(got, want):
        if not all(_same(x, y) for x, y in zip(g, w)):
            problems.append(f"row differs: spark={g} sql={w}")
            if len(problems) > 5:
                break
    return problems
