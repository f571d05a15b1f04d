"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from adcast.sources.tables import SCHEMAS


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duckdb_result(root, sql)
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    idx = [cols.index(c) for c in got_cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
