"""Comparing a Spark result with its reference SQL run by DuckDB."""

from __future__ import annotations

import decimal
import math

import duckdb

from pretrial_analytics.schemas import SOURCES

ORDERED = {"case_dump_sorted", "arrest_distribution"}


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table as a view of its Parquet file."""
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalized(rows, ordered: bool) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)
