"""Compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _close(a, b, rel) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, sql: str, data_dir: str, key: list[str], rel: float = 1e-9,
                columns: list[str] | None = None):
    got_records = [r.asDict() for r in spark_df.collect()]
    cur = duck(data_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_records = [dict(zip(want_cols, r)) for r in cur.fetchall()]
    columns = columns or list(spark_df.columns)
    assert sorted(columns) == sorted(c for c in want_cols if c in columns), (
        list(spark_df.columns), want_cols)
    got = rows_of(got_records, columns)
    want = rows_of(want_records, columns)
    kidx = [columns.index(k) for k in key]

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in kidx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_keys = [tuple(r[i] for i in kidx) for r in got]
    assert len(set(got_keys)) == len(got_keys), "duplicate keys in result"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"\n got {g}\nwant {w}"
