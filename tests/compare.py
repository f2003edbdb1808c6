"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["trip_records", "zones", "dispatch_bases", "download_pages", "link_files", "trip_messages"]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if hasattr(v, "isoformat"):
        text = v.isoformat().replace("T", " ")
        # pandas turns DuckDB dates into midnight timestamps
        return text[:-9] if text.endswith(" 00:00:00") else text
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False)), key=_key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
                assert x == y or math.isclose(x, y, rel_tol=rel), (ra, re_)
            else:
                assert x == y, (ra, re_)
