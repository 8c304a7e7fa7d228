"""Comparison helpers: DuckDB over the same Parquet tables, and row multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["employee_turnstile_log", "employee", "person", "employee_manage", "job_position",
          "position_translate", "work_schedule", "work_schedule_day_hour"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        extra = list((actual - expected).elements())[:5]
        missing = list((expected - actual).elements())[:5]
        raise AssertionError(f"{label}: {sum(actual.values())} rows vs {sum(expected.values())}; "
                             f"unexpected {extra}; missing {missing}")
