"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["forecast_registry", "dim_fqhc", "fact_care_gaps", "fact_care_gap_ff", "fact_high_utilizer",
          "care_gap_mart", "forecast_run", "forecast_output", "forecast_training", "raw_forecast"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _nan_flag(v):
    return isinstance(v, float) and math.isnan(v)


def _key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if v is None:
            out.append((0, ""))
        elif i in float_cols:
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def rows(df: pd.DataFrame, columns: list[str]):
    df = df[columns]
    data = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return data


def _is_date(v) -> bool:
    return isinstance(v, dt.date) and not isinstance(v, dt.datetime)


def _align_dates(a: list[tuple], e: list[tuple], ncols: int) -> list[tuple]:
    """Give ``e`` plain dates wherever ``a`` holds plain dates in that column."""
    date_cols = {i for i in range(ncols) if any(_is_date(r[i]) for r in a)}
    if not date_cols:
        return e
    def fix(v):
        return v.date() if isinstance(v, dt.datetime) else v
    return [tuple(fix(v) if i in date_cols else v for i, v in enumerate(r)) for r in e]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                abs_tol: float = 1e-6, ordered: bool = False) -> None:
    """Same columns, same rows (as a multiset unless ``ordered``), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = rows(actual, cols), rows(expected, cols)
    e = _align_dates(a, e, len(cols))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    float_cols = {i for i, c in enumerate(cols)
                  if any(isinstance(r[i], float) for r in a + e)}
    if not ordered:
        a = sorted(a, key=lambda r: _key(r, float_cols))
        e = sorted(e, key=lambda r: _key(r, float_cols))
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rel, abs_tol), (cols[i], ra, re_)


def _close(x, y, rel, abs_tol) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))
    return x == y
