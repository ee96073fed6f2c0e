"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("listings", "image_files", "image_vectors", "run_vectors", "run_probabilities", "run_classes", "train_history")


def duckdb_views(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{sf_dir}/{t}.parquet')")
    return con


def normalize(value, digits: int = 9):
    """A hashable, rounding-tolerant form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict(), digits)
    return value


def rows_of(records, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in r) for r in records)


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the DuckDB result."""
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    return a - b, b - a
