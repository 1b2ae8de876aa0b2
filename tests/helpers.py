"""Order-insensitive comparison of Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["summonses", "fines", "weather", "schools", "businesses", "permits", "street_segments",
          "street_suffixes", "borough_stats", "borough_shapes"]


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "None"
    if isinstance(v, float):
        return "None" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return f"{float(v):.6g}"
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if hasattr(v, "tolist"):
        return str(v.tolist())
    return str(v)


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def _same(a, b) -> bool:
    x, y = _number(a), _number(b)
    if x is not None and y is not None:
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return _cell(a) == _cell(b)


def canonical(pdf: pd.DataFrame) -> list[tuple]:
    """Rows sorted by a rounded text form; the raw values are kept for comparison."""
    raw = list(pdf.astype(object).itertuples(index=False, name=None))
    return [r for _, r in sorted(((tuple(_cell(v) for v in r), r) for r in raw), key=lambda p: p[0])]


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Same columns and the same multiset of rows; floats equal to a relative 1e-9."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    diff = [(x, y) for x, y in zip(canonical(got), canonical(want))
            if not all(_same(a, b) for a, b in zip(x, y))]
    assert not diff, diff[:3]
