"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_bars", "bar_file_lines", "analysis_requests", "analysis_runs", "users", "report_files")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and len(df[c].dropna()) and hasattr(df[c].dropna().iloc[0], "__len__") \
                and not isinstance(df[c].dropna().iloc[0], str):
            df[c] = df[c].map(lambda v: tuple(v) if v is not None else None)
        if df[c].dtype == object and len(df[c].dropna()) and type(df[c].dropna().iloc[0]).__name__ == "date":
            df[c] = pd.to_datetime(df[c])
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys: list[str],
                rtol: float = 1e-7, atol: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    duck_df = duck_df[cols]
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    a, b = _norm(spark_df, keys), _norm(duck_df, keys)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype="float64")
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype="float64")
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g.\n{a.iloc[bad[:5]]}\n{b.iloc[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            xs = [v.item() if hasattr(v, "item") else v for v in xs]
            ys = [v.item() if hasattr(v, "item") else v for v in ys]
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (_num(p) and _num(q) and float(p) == float(q))]
            assert not diff, f"column {c}: {len(diff)} rows differ, e.g. {[(xs[i], ys[i]) for i in diff[:5]]}"


def _num(v) -> bool:
    return isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool)
