"""Run a query in DuckDB over a folder of raw tables and compare with a DataFrame."""

from __future__ import annotations

import decimal
import os

import duckdb

RAW_TABLES = ["ontime_rows", "reporting_lines", "airport_codes", "tail_registry", "travelers"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duck_rows(folder, sql)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert df.columns == cols
    if ordered:
        assert got == expected
    else:
        assert sorted(map(repr, got)) == sorted(map(repr, expected))
