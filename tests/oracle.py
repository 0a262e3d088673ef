"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["impressions", "request_lines", "interest_taxonomy"]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def compare(spark_df, tables_dir: str, sql: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB) as multisets of normalised tuples."""
    ours = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    theirs = Counter(tuple(_norm(v) for v in r) for r in duckdb_rows(tables_dir, sql))
    return ours - theirs, theirs - ours
