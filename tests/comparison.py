"""Compare a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("api_responses", "raw_observations", "fact_observations", "dim_series", "series_catalog", "pipeline_runs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return f"{v + 0.0:.17g}"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return f"{float(v):.9g}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _coarse(v):
    """A sort key that puts values equal within rounding next to each other."""
    if isinstance(v, str) and v not in ("NaN", "inf", "-inf"):
        try:
            return f"{float(v):.6g}"
        except ValueError:
            return v
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    try:
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    except (TypeError, ValueError):
        return False


def differences(spark_cols, spark_rows, sql_cols, sql_rows, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the results agree (floating
    values within a relative 1e-9, as summation order may differ)."""
    problems = []
    if list(spark_cols) != list(sql_cols):
        problems.append(f"columns {list(spark_cols)} != {list(sql_cols)}")
    a = sorted(normalized(spark_rows), key=lambda r: repr(_coarse(r)))
    b = sorted(normalized(sql_rows), key=lambda r: repr(_coarse(r)))
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        from collections import Counter
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())[:limit]
        only_b = list((cb - ca).elements())[:limit]
        problems.append(f"rows {len(a)} vs {len(b)}; only in query: {only_a}; only in SQL: {only_b}")
    return problems
