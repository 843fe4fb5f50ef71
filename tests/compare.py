"""Compare a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("price_landing", "landing_batches", "price_store", "weather_payloads", "weather_store")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame):
    return [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9):
    got = spark_df.toPandas()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    w = [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    assert list(got.columns) == names, (list(got.columns), names)
    g = rows_of(got)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (i, a, b)
