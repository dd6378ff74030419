"""Compare a Spark job's result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from cartwright.plans import reference_sql

TABLES = ("event_log", "behavior_events", "order_events", "payment_events", "raw_customers",
          "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
          "raw_products", "raw_sellers", "raw_category_translation", "raw_geolocation")


def data_dir(sf: str) -> str:
    """Folder of one scale (``sf0.01``) or the ``odd`` copy under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return float(f"{float(value):.11g}")  # a relative tolerance
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_matches_sql(df, tables_dir: str, name: str) -> None:
    sql = reference_sql(name)
    assert sql, f"no reference SQL for {name}"
    cols, expected = rows_of_sql(duck(tables_dir), sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    if Counter(got) != Counter(expected):
        missing = list((Counter(expected) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(expected)).elements())[:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)} expected;\n"
                             f" missing {missing}\n extra {extra}")
