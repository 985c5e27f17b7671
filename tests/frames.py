"""Order-insensitive comparison of query results coming from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "hotels", "extract_files", "extract_rows", "ledger_uploads", "ledger_cells", "stored_budgets", "competitor_rates", "documents", "conversations",
)


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each delivered table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return list(sdf.columns), [tuple(r) for r in sdf.collect()]


def _plain(v):
    """Make values from both engines comparable: numbers as float, times as naive UTC, arrays as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _coarse(v):
    """Sort key that tolerates float noise."""
    if isinstance(v, float):
        return (1, float(f"{v:.4g}"))
    if v is None:
        return (0, "")
    return (2, str(v))


def _sort_key(r: tuple):
    return tuple(_coarse(x) for x in r), repr(r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(got: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], show: int = 5) -> str | None:
    """Describe how two results differ as multisets of rows, or None when they match."""
    (ca, ra), (cb, rb) = got, expected
    if ca != cb:
        return f"columns differ: {ca} vs {cb}"
    a = [tuple(_plain(x) for x in r) for r in ra]
    b = [tuple(_plain(x) for x in r) for r in rb]
    exact_a, exact_b = Counter(a), Counter(b)
    if exact_a == exact_b:
        return None
    a = sorted(a, key=_sort_key)
    b = sorted(b, key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    only_a = list((exact_a - exact_b).elements())[:show]
    only_b = list((exact_b - exact_a).elements())[:show]
    return f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}"
