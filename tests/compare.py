"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ngram_lines", "corpus_shards", "prediction_requests", "suggestion_feedback", "documents"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list | np.ndarray):
        return tuple(v)
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False, limit: int = 5) -> list[str]:
    """Human-readable differences (empty when the results agree)."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    a, b = rows(spark_pdf, cols), rows(duck_pdf, cols)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    problems = []
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(same(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) >= limit:
                break
    return problems
