"""Landed events in buckets of their id, so that jobs remove replays without a shuffle.

Every copy of an event lies in the bucket that its id names, also when a later load
brings it.  A job that removes replays from such a table works within buckets; it
moves no events, only its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EventStore:
    """Bucketed tables under one folder, known to the session's catalog as ``<name>_<table>``.

    ``buckets`` must stay the same for the life of a store.  Choose it so that a bucket of
    the whole history fits a task, a few hundred MB of compressed events."""

    def __init__(self, spark: SparkSession, folder: str, name: str, buckets: int):
        self.spark, self.folder, self.name, self.buckets = spark, folder.rstrip("/"), name, buckets

    def land(self, table: str, events: DataFrame) -> None:
        """Append a load of events, which must have an ``event_id``; each bucket gets one file."""
        (events.repartition(self.buckets, "event_id").write.bucketBy(self.buckets, "event_id")
         .mode("append").option("path", f"{self.folder}/{table}").saveAsTable(f"{self.name}_{table}"))

    def register(self, table: str, schema: str) -> None:
        """Make a table that an earlier session landed known to this one."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name}_{table} ({schema}) USING parquet"
                       f" CLUSTERED BY (event_id) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{table}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{table}")

    def layout(self, table: str) -> DataFrame:
        """Rows of each bucket, and how many of them are replays."""
        copies = self.read(table).groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
        bucket = F.pmod(F.hash("event_id"), F.lit(self.buckets)).alias("bucket")
        return copies.groupBy(bucket).agg(F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("replays"))
