"""Comparing a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = ["readings", "reading_lines", "word_lines", "step_records", "change_records",
                  "lookup_replies", "marks_left", "marks_right"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols = [f'"{c}"' for c in df.columns]
    got = spark_rows(df)
    exp = duck_rows(con, sql, cols)
    if got != exp:
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(exp.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
