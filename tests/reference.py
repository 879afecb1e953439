"""Runs reference SQL in DuckDB over the Parquet tables and compares it with a Spark result."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("log_lines", "log_templates", "report_lines", "window_labels", "events", "documents")


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _value(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    return v


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for column in out.columns:
        series = out[column]
        if pd.api.types.is_bool_dtype(series):
            out[column] = series.astype(object)
        elif pd.api.types.is_numeric_dtype(series) and not pd.api.types.is_datetime64_any_dtype(series):
            out[column] = series.astype("float64")
        else:
            out[column] = pd.Series([_value(v) for v in series], dtype=object)
    keys = list(out.columns)
    return out.sort_values(keys, key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same(spark_frame: pd.DataFrame, reference: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(spark_frame.columns) == list(reference.columns), (
        list(spark_frame.columns), list(reference.columns))
    assert len(spark_frame) == len(reference), (len(spark_frame), len(reference))
    left, right = _normalize(spark_frame), _normalize(reference)
    for column in left.columns:
        a, b = left[column], right[column]
        if a.dtype == "float64" and b.dtype == "float64":
            assert np.allclose(a.to_numpy(), b.to_numpy(), rtol=rtol, equal_nan=True), column
        else:
            mismatch = [(x, y) for x, y in zip(a, b) if not (x == y or (pd.isna(x) and pd.isna(y)))]
            assert not mismatch, (column, mismatch[:3])
