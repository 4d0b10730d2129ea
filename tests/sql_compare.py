"""Runs SQL over the landing tables in DuckDB and compares with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(spark_df, con, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    rel = con.sql(sql)
    cols = columns or list(rel.columns)
    theirs = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    ours = spark_df.select(*cols).collect()
    a = sorted((tuple(_norm(x) for x in r) for r in ours), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in theirs), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:3]}; only sql {list(sb - sa)[:3]}"
