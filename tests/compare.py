"""Multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb

TABLES = ("stocks", "prices", "price_deliveries", "quotes", "quote_lines", "vendor_precedence", "vendor_deliveries")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.11g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(spark_df, sql: str, folder: str):
    """Same rows as a multiset; doubles may differ in their last bits (sums in another order)."""
    cols, expected = duckdb_rows(sql, folder)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = sorted(normalized(spark_df.collect()), key=lambda r: repr(_coarse(r)))
    want = sorted(normalized(expected), key=lambda r: repr(_coarse(r)))
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        raise AssertionError(f"rows differ, first pairs (got, expected): {bad[:5]}")
