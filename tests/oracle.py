"""Compare a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df, con, sql, name=""):
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        if g != e:
            for a, b, c in zip(g, e, cols):
                if isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                    continue
                assert a == b, f"{name}: column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
