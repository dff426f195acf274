"""Helpers shared by the tests: comparable rows from Spark and from DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

TABLES = ("app_users", "purchases", "retention_panel")


def normalise(value):
    """Comparable form of a result value: doubles to 6 places, decimals to float."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return float(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(folder: Path, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
