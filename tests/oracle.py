"""Run reference SQL in DuckDB over the raw tables and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

RAW_TABLES = ("feed_items", "play_batches", "export_files", "track_docs", "track_catalog",
              "sync_cursors")


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (decimal.Decimal, float)):
        return ("n", round(float(v), 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("~",)
    return (type(v).__name__, v)


def rows_of(records) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, rows_of(df.collect())


def diff(expected: list, actual: list, limit: int = 5) -> str:
    from collections import Counter
    e, a = Counter(expected), Counter(actual)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    return (f"{len(missing)} missing, {len(extra)} extra\n"
            f"missing: {missing[:limit]}\nextra: {extra[:limit]}")
