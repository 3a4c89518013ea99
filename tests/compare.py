"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("page_files", "book_catalogue", "volume_files", "metrics_export", "documents")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_equal(spark_df, folder: str, sql: str, digits: int = 6) -> None:
    cols, want = duck(folder, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = sorted((_norm(tuple(r), digits) for r in spark_df.collect()), key=repr)
    exp = sorted((_norm(tuple(r), digits) for r in want), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatched = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatched, mismatched[:3]
