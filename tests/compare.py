"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

from reelhouse.plans import sql as statements

TABLES = [
    "title_basics_raw", "name_basics_raw", "title_crew_raw", "title_episode_raw",
    "title_ratings_raw", "title_akas_raw", "title_principals_raw", "language_codes_raw",
    "region_codes_raw",
]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each landed table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_statement(con: duckdb.DuckDBPyConnection, name: str) -> pd.DataFrame:
    return con.execute(statements.statement(name)).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(f"{v:.6g}")))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> str:
    """Empty when the two results hold the same rows, else a short description.

    Rows are compared as multisets: both sides are sorted and compared pairwise,
    numbers with a relative tolerance of 1e-9.
    """
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a = sorted(rows(spark_pdf, cols), key=_sort_key)
    b = sorted(rows(duck_pdf, cols), key=_sort_key)
    if len(a) != len(b):
        ca, cb = Counter(map(_sort_key, a)), Counter(map(_sort_key, b))
        return (
            f"rows {len(a)} vs {len(b)}; only spark {list((ca - cb).elements())[:5]}; "
            f"only duckdb {list((cb - ca).elements())[:5]}"
        )
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    if not bad:
        return ""
    return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs duckdb {bad[0][1]}"
