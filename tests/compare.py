"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("series_catalog", "daily_demand", "invoice_lines", "forecast_submissions", "holiday_calendar")


def duck(data_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if hasattr(v, "tolist") and not hasattr(v, "item"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
        return v.item()
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    return v


def _close(x, y, rel: float, abs_: float) -> bool:
    if isinstance(x, list) or isinstance(y, list):
        return (
            isinstance(x, list) and isinstance(y, list) and len(x) == len(y)
            and all(_close(a, b, rel, abs_) for a, b in zip(x, y))
        )
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return x == y


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when equal)."""
    problems: list[str] = []
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = actual[cols].copy()
    e = expected[cols].copy()
    for df in (a, e):
        for c in cols:
            df[c] = pd.Series([_norm(v) for v in df[c]], dtype=object, index=df.index)
    a = a.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(key, kind="mergesort").reset_index(drop=True)
    ka = list(map(tuple, a[key].values.tolist()))
    ke = list(map(tuple, e[key].values.tolist()))
    if ka != ke:
        sa, se = set(ka), set(ke)
        problems.append(f"keys differ: only actual {sorted(sa - se)[:5]}, only expected {sorted(se - sa)[:5]}")
        return problems
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if not _close(x, y, rel, abs_):
                problems.append(f"{c} row {ka[i]}: {x!r} != {y!r}")
            if len(problems) > 10:
                return problems
    return problems
