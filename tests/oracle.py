"""Comparison of Spark results with SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_norm(x, places) for x in seq)
        return _norm(seq, places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    # Floats are rounded coarsely for ordering only, so a last-digit difference
    # between engines cannot change which rows are paired for comparison.
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 3))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("v", repr(v))
    return tuple(k(v) for v in row)


def rows_of(records, columns, places):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c], 12) for c in columns))
    return sorted(out, key=_sort_key)


def spark_rows(df, places=6):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, places)


def duck_rows(con, sql, columns, places=6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(recs, columns, places)


def close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(df, con, sql, tol=1e-6, loose=None):
    """Spark rows of ``df`` equal the SQL rows, floats within ``tol``.

    ``loose`` maps column names to a larger tolerance, for columns rounded to
    a few places where the two engines' summation order can move a value
    across a rounding boundary.
    """
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    tols = [(loose or {}).get(c, tol) for c in cols]
    for a, b in zip(got, want):
        ok = all(close(x, y, t) for x, y, t in zip(a, b, tols))
        assert ok, f"first difference:\n spark {a}\n  sql  {b}\n columns {cols}"
