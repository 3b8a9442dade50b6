"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables,
as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("accounts", "client_master", "sip_registrations", "lumpsum_txns", "report_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def differences(spark_df, sql: str, root: str, limit: int = 5):
    """(n_spark, n_duck, examples of rows only in one side); columns compared by name."""
    cols = spark_df.columns
    left = Counter(tuple(norm(r[c]) for c in cols) for r in spark_df.collect())
    res = duck(root).execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    missing = [c for c in cols if c not in names]
    if missing:
        return sum(left.values()), len(rows), [("missing columns", missing)]
    idx = [names.index(c) for c in cols]
    right = Counter(tuple(norm(r[i]) for i in idx) for r in rows)
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    diffs = [("spark only", r) for r in only_left] + [("duckdb only", r) for r in only_right]
    return sum(left.values()), sum(right.values()), diffs
