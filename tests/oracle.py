"""Compare a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("probes", "polls", "job_files", "archive_samples", "completions", "requests")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e12 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, folder: str, sql: str, tolerance: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when
    equal as multisets of rows, columns matched by name)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if set(s_cols) != set(d_cols):
        return [f"columns differ: spark={s_cols} sql={d_cols}"]
    order = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in order) for r in d_rows]
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} sql={len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, tolerance):
            problems.append(f"spark={x}\n  sql={y}")
            if len(problems) > 5:
                break
    return problems


def _close(x, y, tol) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return abs(float(x) - float(y)) <= tol * max(1.0, abs(x), abs(y))
    return x == y
