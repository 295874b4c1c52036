"""Compare a Spark job's rows with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("incidents", "incident_updates", "score_requests", "model_scores", "holidays")


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
        except Exception:
            return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(values, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in values), key=repr)


def compare(spark_df, con, sql: str, columns: list[str] | None = None, rel_tol: float = 1e-6) -> None:
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cols = columns or spark_df.columns
    exp_df = con.execute(sql).df()
    missing = [c for c in cols if c not in exp_df.columns]
    assert not missing, f"reference query lacks columns {missing}"
    exp = exp_df.to_dict("records")
    a, b = rows(got, cols), rows(exp, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6), f"{c}: {u} != {v} in {x} vs {y}"
            else:
                assert u == v, f"{c}: {u!r} != {v!r} in {x} vs {y}"
