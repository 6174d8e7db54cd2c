"""Comparing job results with DuckDB statements over the same tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["yellow_trips", "green_trips", "trip_lines", "zones", "catalogue_pages", "api_responses",
          "kb_articles", "questions"]


def norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_rows(got, expected):
    """Equal as multisets of rows."""
    return sorted(got, key=_key) == sorted(expected, key=_key)
