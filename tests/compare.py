"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["attack_events", "places", "regions", "place_aliases", "ip_blocks", "payload_samples"]


def duck(data_dir: str | Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(data_dir) / (t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4e}"))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str | Path, columns: bool = True) -> None:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if columns:
        assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark {g}\n duck  {e}"
