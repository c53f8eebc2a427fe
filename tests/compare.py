"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

from snapdiff import schemas


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in schemas.LANDED:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def compare(df, sql: str, root: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(sql, root)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: spark={df.columns} duckdb={cols}"
    got = [tuple(r) for r in df.collect()]
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return (f"rows differ: spark={len(got)} duckdb={len(expected)}\n"
            f"  only in spark: {only_spark}\n  only in duckdb: {only_duck}")
