"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "samples",
    "datagrams",
    "log_lines",
    "archive_lines",
    "host_counters",
    "minute_view",
    "second_view",
    "report_requests",
    "documents",
)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False, digits: int = 9):
    cols, expected = duck_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(x, 17) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x, 17) for x in r) for r in expected]
    if not ordered:
        if _rounded(got, digits) == _rounded(want, digits):
            return
        # Sums taken in another order may differ in the last bits; pair the rows
        # up by a coarse sort and compare with a tolerance.
        got = sorted(got, key=_coarse)
        want = sorted(want, key=_coarse)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} differs from expected {w}"


def _rounded(rows, digits):
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _coarse(row):
    return tuple(
        (0, "") if v is None else (1, float(f"{v:.5g}")) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_close(got_df, want_df):
    """Two DataFrames hold the same rows, floats equal up to summation order."""
    assert list(got_df.columns) == list(want_df.columns)
    got = sorted((tuple(_norm(x, 17) for x in r) for r in got_df.collect()), key=_coarse)
    want = sorted((tuple(_norm(x, 17) for x in r) for r in want_df.collect()), key=_coarse)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w), f"row {g} differs from expected {w}"
