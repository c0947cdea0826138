"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["rides", "weather_hours", "target_rows", "target_labels", "forecasts"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``tables_dir`` as DuckDB views."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (2, f"{x:.6g}") if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return str(a)[:19] == str(b)[:19]
    return a == b


def compare(spark_df, tables_dir: str, sql: str, tol: float = 1e-9) -> list[str]:
    """Problems found comparing the Spark result with the SQL result (empty when equal)."""
    names, expected = duckdb_result(tables_dir, sql)
    got_names = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    problems = []
    if got_names != names:
        problems.append(f"columns differ: {got_names} vs {names}")
    common = [c for c in got_names if c in names]
    gi = [got_names.index(c) for c in common]
    ei = [names.index(c) for c in common]
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
    a = sorted((tuple(_norm(r[i]) for i in gi) for r in got), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in ei) for r in expected), key=_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {ra} vs {rb}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
