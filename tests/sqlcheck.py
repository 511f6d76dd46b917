"""Compare a Spark job with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["invoice_lines", "invoice_feed", "point_feed", "pickup_points", "text_lines"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_matches_sql(df, sql: str, folder: str) -> None:
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows(sql, folder))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
