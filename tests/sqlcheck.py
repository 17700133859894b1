"""Comparing a Spark result with the SQL restatement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("lms_loan_daily", "label_definitions", "run_requests")


def _key(v):
    if v is None:
        return "~"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_key(x) for x in v) + "]"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return str(v)


def _same(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if math.isnan(float(x)) and math.isnan(float(y)):
                continue
            if not math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif _key(x) != _key(y):
            return False
    return True


def sql_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(r) for r in cur.fetchall()]


def assert_matches_sql(frame, sql: str, data_dir: str, ordered: bool = False) -> None:
    """The frame holds the same columns and rows as the SQL (as multisets unless ``ordered``)."""
    cols, expected = sql_rows(sql, data_dir)
    assert frame.columns == cols
    got = [tuple(r) for r in frame.collect()]
    assert len(got) == len(expected)
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_key(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    bad = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
