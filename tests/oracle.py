"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "bars", "model_scores", "fundamentals", "news_fetches", "tick_log",
    "lexicon", "model_specs", "model_tensors",
]


def duckdb_frame(base: str, sql: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _assert_same_multiset(got: pd.DataFrame, expected: pd.DataFrame, rel, abs_):
    def order(df):
        rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
        return sorted(rows, key=repr)

    g, e = order(got), order(expected)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"


def assert_same_rows(spark_df, expected: pd.DataFrame, key, rel=1e-6, abs_=1e-9):
    """Same columns and rows; ``key`` identifies rows, ``None`` compares multisets."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key is None:
        _assert_same_multiset(got, expected, rel, abs_)
        return
    got_rows = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    exp_rows = {tuple(_norm(r[k]) for k in key): r for r in expected.to_dict("records")}
    assert len(got_rows) == len(got), "duplicate keys in result"
    missing = set(exp_rows) - set(got_rows)
    assert not missing, f"missing keys, e.g. {sorted(missing, key=str)[:3]}"
    bad = []
    for k, exp in exp_rows.items():
        row = got_rows[k]
        for c in expected.columns:
            if not _close(_norm(row[c]), _norm(exp[c]), rel, abs_):
                bad.append((k, c, row[c], exp[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"


def check_against_sql(spark_df, base: str, sql: str, key, **tol):
    assert_same_rows(spark_df, duckdb_frame(base, sql), key, **tol)
