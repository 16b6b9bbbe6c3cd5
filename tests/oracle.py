"""Compare a Spark result with DuckDB running equivalent SQL over the same tables."""

from __future__ import annotations

import decimal
import glob
import json
import math
import os
from datetime import date, datetime

import duckdb


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float, int)) and not isinstance(value, bool):
        return round(float(value), 6)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalized_rows(rows, columns=None):
    out = []
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_key)


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalized_rows(con.execute(sql).fetchall())


def close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"


def json_equal(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return a is b
    return json.loads(a) == json.loads(b)
