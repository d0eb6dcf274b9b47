"""Comparison of Spark results with DuckDB result SQL over the same Parquet tables."""
from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("provider_registry", "search_requests", "harvest_pages", "fetch_attempts",
          "work_records")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


def rows(df: pd.DataFrame) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.itertuples(index=False, name=None)),
                  key=repr)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in result "
                             f"{sorted(sa - sb, key=repr)[:3]}; only in the SQL result "
                             f"{sorted(sb - sa, key=repr)[:3]}")
