"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

POLL_TABLES = (
    "classes",
    "sessions",
    "votes",
    "session_logs",
    "legacy_import",
    "class_requests",
    "session_requests",
    "poll_events",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in POLL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(spark_df, data_dir: str, sql: str) -> str | None:
    """None if equal; otherwise a short description of the difference."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if sorted(s_cols) != sorted(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    a = as_multiset(s_cols, s_rows, s_cols)
    b = as_multiset(d_cols, d_rows, s_cols)
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_a}; sql only {only_b}"
