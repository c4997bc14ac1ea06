"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from skyweave.schemas import TABLES


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 7)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when equal as multisets (columns by name), else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_result(tables_dir, sql)
    if sorted(scols) != sorted(dcols):
        return f"columns differ: spark={scols} duckdb={dcols}"
    order = [dcols.index(c) for c in scols]
    drows = [tuple(r[i] for i in order) for r in drows]
    a, b = multiset(srows), multiset(drows)
    if a == b:
        return None
    only_s, only_d = a - b, b - a
    return (f"{sum(only_s.values())} rows only in spark, {sum(only_d.values())} only in duckdb; "
            f"e.g. spark={list(only_s)[:2]} duckdb={list(only_d)[:2]}")
