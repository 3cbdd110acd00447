"""Compare a Spark result with the same query run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("time", v.isoformat())
    if isinstance(v, dict):
        return ("map", tuple(sorted(v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("str", str(v))


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "num":
            out.append((v[0], float(f"{v[1]:.12g}")))
        else:
            out.append((v[0], str(v[1:])))
    return tuple(out)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], [d[0] for d in res.description]


def assert_same(spark_df, base_dir: str, sql: str, ordered: bool = False):
    con = duck(base_dir)
    expected, names = rows_of_duck(con, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (
        spark_df.columns,
        names,
    )
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), (i, g, e)
