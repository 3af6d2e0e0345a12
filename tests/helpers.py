"""Shared helpers: DuckDB views over the stored tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["user_history", "payloads", "summary_files", "summary_archive", "feed_sources"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def columns_of_duck(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]
