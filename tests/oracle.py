"""Helpers that compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["chart_events", "admission_rows", "station_rows", "sensor_lines", "chart_rows",
          "risk_scores", "forecasts", "class_outputs", "run_history"]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with one view per input table of ``base_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def compare(df, con, sql: str) -> str | None:
    """None when the Spark DataFrame and the SQL give the same bag of rows, else a message."""
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = spark_rows(df)
    if len(got) != len(expected):
        return f"row count differs: spark {len(got)} sql {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not _close(g, e):
            return f"first differing row: spark {g} sql {e}"
    return None
