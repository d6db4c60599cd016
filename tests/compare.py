"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, exclude=(), rel=1e-9, key_cols=None):
    cols, drows = duckdb_rows(tables_dir, sql)
    scols = [c for c in spark_df.columns if c not in exclude]
    dcols = [c for c in cols if c not in exclude]
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    didx = [cols.index(c) for c in dcols]
    srows = [tuple(_norm(r[c]) for c in scols) for r in spark_df.collect()]
    drows = [tuple(_norm(r[i]) for i in didx) for r in drows]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    if key_cols:
        kidx = [scols.index(c) for c in key_cols]
        sk = sorted(srows, key=lambda r: _key([r[i] for i in kidx]))
        dk = sorted(drows, key=lambda r: _key([r[i] for i in kidx]))
    else:
        sk, dk = sorted(srows, key=_key), sorted(drows, key=_key)
    for a, b in zip(sk, dk):
        for c, x, y in zip(scols, a, b):
            assert _close(x, y, rel), f"column {c}: spark {x!r} vs duckdb {y!r}\nspark row {a}\nduckdb row {b}"
