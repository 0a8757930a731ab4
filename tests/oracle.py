"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

RAW = ("song_records", "log_events", "csv_events", "log_lines")


def duck(root: str):
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(root, name)}.parquet'")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item"):  # numpy scalars
        return _norm_value(v.item())
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if len(v.isoformat()) >= 10 else v.isoformat()
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str, ordered_by: list[str] | None = None) -> None:
    """Same multiset of rows (and, with ``ordered_by``, the same order)."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if g != w:
        have = set(g)
        missing = [r for r in w if r not in have][:5]
        raise AssertionError(f"rows differ, e.g. expected but missing: {missing}")
    if ordered_by:
        seq = [tuple(_norm_value(v) for v in r) for r in got[ordered_by].itertuples(index=False)]
        exp = [tuple(_norm_value(v) for v in r) for r in want[ordered_by].itertuples(index=False)]
        assert seq == exp, "row order differs"
