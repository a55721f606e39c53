"""Compare Spark results with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "repo_commits", "repo_languages", "feature_rows", "labelled_authors", "labelled_runs",
    "part", "lineitem", "orders", "customer",
)


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck_connect(data_dir)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols, dtype=object)
    return cols, rows_of(pdf)


def assert_matches_sql(sdf, data_dir: str, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, got = spark_rows(sdf)
    expected_df = duck_frame(data_dir, sql)
    assert list(expected_df.columns) == cols
    expected = rows_of(expected_df.astype(object))
    assert len(got) == len(expected)
    assert got == expected
