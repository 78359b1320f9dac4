"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
            if (s.dropna() == s.dropna().dt.normalize()).all():
                out[c] = s.map(lambda v: None if pd.isna(v) else v.date().isoformat())
            else:
                out[c] = s
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
    return out


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, keys, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(ref.columns), (list(spark_df.columns), list(ref.columns))
    assert len(spark_df) == len(ref), (len(spark_df), len(ref))
    a = _normal(spark_df).sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    b = _normal(ref).sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c].tolist(), b[c].tolist()
        for i, (u, v) in enumerate(zip(x, y)):
            nu = _missing(u)
            nv = _missing(v)
            if nu or nv:
                assert nu and nv, (c, i, u, v, a.iloc[i].to_dict())
                continue
            if isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
                fu, fv = float(u), float(v)
                if math.isinf(fu) or math.isinf(fv):
                    assert fu == fv, (c, i, u, v)
                else:
                    assert math.isclose(fu, fv, rel_tol=rel, abs_tol=abs_tol), (c, i, u, v, a.iloc[i].to_dict())
            else:
                if isinstance(u, (np.integer, int)) and isinstance(v, (np.integer, int, float)):
                    assert int(u) == int(v), (c, i, u, v)
                else:
                    assert u == v, (c, i, u, v, a.iloc[i].to_dict())


def check(spark_result, folder: str, sql: str, keys, **tol) -> None:
    assert_same(spark_result.toPandas(), duckdb_result(folder, sql), keys, **tol)
