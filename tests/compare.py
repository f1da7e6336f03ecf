"""Comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("ratings", "movies", "links", "tags", "title_basics", "title_ratings", "crew", "principals",
              "people", "rating_events")


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 6) + 0.0
    return v


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(_plain)
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            df[c] = (pd.to_datetime(s, utc=True) if getattr(s.dt, "tz", None) is None else s.dt.tz_convert("UTC"))
    key = list(df.columns)
    return df.sort_values(key, key=lambda s: s.astype(str) if s.dtype == object else s).reset_index(drop=True)


def mismatches(spark_df: pd.DataFrame, ref: pd.DataFrame, tol: float = 1e-6) -> list[str]:
    """Differences between two result tables, as messages (empty when equal)."""
    if list(spark_df.columns) != list(ref.columns):
        return [f"columns {list(spark_df.columns)} != {list(ref.columns)}"]
    if len(spark_df) != len(ref):
        return [f"rows {len(spark_df)} != {len(ref)}"]
    a_all, b_all = _norm(spark_df), _norm(ref)
    out = []
    for c in spark_df.columns:
        a, b = a_all[c], b_all[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            bad = ~((np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= tol * np.maximum(1, np.abs(y))))
        else:
            bad = a.astype(str).to_numpy() != b.astype(str).to_numpy()
        if bad.any():
            out.append(f"{c}: {int(bad.sum())} values differ")
    return out
