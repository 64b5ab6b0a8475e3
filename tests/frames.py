"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["standings_daily", "standings_final", "team_batting", "team_pitching", "team_fielding",
          "team_running", "player_batting", "player_batting_detail", "player_pitching", "roster_files",
          "roster_feed", "stored_pages"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo is not None else v
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Assert that a Spark result and a DuckDB result hold the same rows (matched on ``key``)."""
    sp = spark_df.toPandas()
    cols = list(sp.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    assert len(sp) == len(duck_df), (len(sp), len(duck_df))
    left = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(sp, cols)}
    right = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(duck_df, cols)}
    assert len(left) == len(sp), "key is not unique in the Spark result"
    assert set(left) == set(right), sorted(set(left) ^ set(right), key=str)[:5]
    bad = []
    for k, a in left.items():
        b = right[k]
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, tol):
                bad.append((k, c, x, y))
    assert not bad, bad[:10]
