"""Comparing Spark results with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ("requests", "wire_records", "packets", "dictionary_entries", "metric_samples")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalize(v, digits: int = 9):
    """A hashable, tolerance-rounded form of a value from either engine."""
    if isinstance(v, Row):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((v - EPOCH).total_seconds() * 1_000_000))
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(f"{float(v):.{digits}g}") if abs(v) >= 2 ** 53 else v
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
        return False
    return a == b


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9):
    """Multiset equality with a relative float tolerance.

    Rows are matched after sorting both sides on a coarse (6-digit) form,
    then compared pairwise with the tolerance. Returns (ok, spark_row, duck_row)
    of the first mismatch.
    """
    a = sorted((normalize(r, 6), normalize(r, 17)) for r in spark_rows)
    b = sorted((normalize(tuple(r), 6), normalize(tuple(r), 17)) for r in duck_rows)
    if len(a) != len(b):
        return False, len(a), len(b)
    for (_, x), (_, y) in zip(a, b):
        if not _close(x, y, rel):
            return False, x, y
    return True, None, None
