"""Helpers for comparing job output with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["brewery_raw", "api_pages", "load_runs", "task_attempts", "subdivisions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.{places + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_result(df, places: int = 6):
    return df.columns, Counter(tuple(_norm(x, places) for x in r) for r in df.collect())


def duck_result(con, sql: str, places: int = 6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x, places) for x in r) for r in cur.fetchall())


def compare(df, con, sql: str, places: int = 6) -> str | None:
    """None when the DataFrame and the SQL give the same columns and rows, else a description."""
    scols, srows = spark_result(df, places)
    dcols, drows = duck_result(con, sql, places)
    if scols != dcols:
        return f"columns differ: spark={scols} sql={dcols}"
    if srows != drows:
        only_s = list((srows - drows).elements())[:3]
        only_d = list((drows - srows).elements())[:3]
        return (f"rows differ: spark {sum(srows.values())} vs sql {sum(drows.values())}; "
                f"only in spark {only_s}; only in sql {only_d}")
    return None
