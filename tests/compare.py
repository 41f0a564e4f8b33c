"""Comparing a Spark result with a DuckDB result of reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.fixtures import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    data = {c: pdf[c].tolist() for c in cols}
    return [tuple(_norm(data[c][i]) for c in cols) for i in range(len(pdf))]


def _close(a, b, atol: float, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, atol, rtol) for x, y in zip(a, b))
    return a == b


def assert_same(
    result: DataFrame,
    con: duckdb.DuckDBPyConnection,
    sql: str,
    key: list[str] | None = None,
    atol: float = 1e-6,
    rtol: float = 1e-9,
    loose: dict[str, float] | None = None,
    max_loose: int = 0,
) -> None:
    """Rows of ``result`` equal the rows of ``sql`` (as multisets, matched by ``key``).

    Columns in ``loose`` may differ by their tolerance in at most ``max_loose`` rows (for half-cent
    rounding ties).
    """
    got = result.toPandas()
    want = con.execute(sql).df()
    cols = list(result.columns)
    assert sorted(want.columns) == sorted(cols), (list(want.columns), cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    order = key or cols
    g = sorted(_rows(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in order))
    w = sorted(_rows(want, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in order))
    loose = loose or {}
    loose_hits = 0
    for gr, wr in zip(g, w):
        for c, a, b in zip(cols, gr, wr):
            if _close(a, b, atol, rtol):
                continue
            if c in loose and a is not None and b is not None and abs(a - b) <= loose[c] + 1e-9:
                loose_hits += 1
                continue
            raise AssertionError(f"column {c}: got {a!r}, expected {b!r} in row {gr} vs {wr}")
    assert loose_hits <= max_loose, f"{loose_hits} rounding differences"
