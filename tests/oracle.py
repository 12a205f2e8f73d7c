"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from medgraph.sources.tables import TABLES, table_path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return value.item()
    return value


def normalized(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str):
    return duck(tables_dir).execute(sql).fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6):
    got = normalized(spark_rows(df), digits)
    want = normalized(sql_rows(tables_dir, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
