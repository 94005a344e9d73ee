"""Order-insensitive comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(float(v)) else float(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _coarse(t):
    def c(x):
        if isinstance(x, float):
            return float(f"{x:.6g}")
        if isinstance(x, tuple):
            return tuple(c(y) for y in x)
        return x
    return repr(c(t))


def _eq(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_eq(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_df, duck_df: pd.DataFrame) -> tuple[bool, str]:
    cols = spark_df.columns
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    s = sorted((tuple(norm(r[c]) for c in cols) for r in spark_df.collect()), key=_coarse)
    d = sorted((tuple(norm(r[c]) for c in cols) for r in duck_df.to_dict("records")), key=_coarse)
    if len(s) != len(d):
        return False, f"row counts differ: {len(s)} vs {len(d)}"
    for a, b in zip(s, d):
        if not _eq(a, b):
            return False, f"first difference: {a} vs {b}"
    return True, ""
