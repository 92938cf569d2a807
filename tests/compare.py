"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from riskloom.sources.tables import TABLES


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        return value.tz_localize(None).isoformat() if value.tzinfo else value.isoformat()
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool) or isinstance(value, (int, str, bytes)):
        return value
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in frame[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist")
                                         and pd.isna(v)) else v) for v in rec))
    return sorted(rows, key=repr)


def assert_same_rows(spark_frame: pd.DataFrame, expected: pd.DataFrame) -> None:
    columns = list(spark_frame.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"columns missing from the reference result: {missing}"
    got, want = _rows(spark_frame, columns), _rows(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b
