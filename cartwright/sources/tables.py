"""Scan the declared source tables of a folder (one Parquet dataset per table).

Reading through :func:`read_table` keeps the scan lazy: Catalyst prunes the
columns a job never touches and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.session import use_utc

EVENT_TABLES = ("behavior_events", "order_events", "payment_events")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one source table (``scan_source``)."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]
