"""Compare a Spark result with the SQL that states it, run in DuckDB over the tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "digit_records",
    "feed_messages",
    "ingest_offsets",
    "model_runs",
    "model_versions",
    "stage_transitions",
    "monitor_ticks",
]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1e6))
    if isinstance(v, dt.date):
        return v.toordinal()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.{digits}g}")
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(rows, digits: int) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in rec) for rec in rows]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(sdf, digits: int = 9) -> tuple[list[str], list[tuple]]:
    return list(sdf.columns), rows_of([tuple(r) for r in sdf.collect()], digits)


def alike(a, b, digits: int) -> bool:
    """Equal, but for the last digit where rounding went different ways."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(alike(x, y, digits) for x, y in zip(a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=10.0 ** (1 - digits)))


def assert_same(sdf, tables_dir: str, sql: str, digits: int = 9, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``)."""
    cols, got = spark_rows(sdf, digits)
    ref_cols, ref = duck(tables_dir, sql)
    assert ref_cols == cols, (ref_cols, cols)
    want = rows_of(ref, digits)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got, want):
        assert alike(a, b, digits), (a, b)
    return len(got)
