"""Exactly-once landing of a stream and window rows that include every event.

Each micro-batch (``foreachBatch``) is

1. de-duplicated by ``(source, event_id)`` inside the batch and against the
   events already landed on the same UTC days (replays are exact copies, so
   they fall on the same day, and only those day partitions are read);
2. written to the landed table under its own ``batch_id`` partition with
   dynamic partition overwrite, so a retried batch replaces what it wrote
   and the anti-join ignores its own partition.

An emission then summarises the windows (or orders, or other keys) that events
landed since the last emission belong to, whole, under the id of the newest batch it covers;
for windows it reads only the days that they lie on.  A
window that late events changed gets a new row; the newest row of a window
counts and the older ones stay for audits.  No event is dropped as late.  A
bounded replay emits once, when its input is exhausted; a continuous query
after every batch.  Emitted rows are never overwritten, and an export that a
crash cut off is repeated from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.windows import utc_day, width_interval, window_start
from cartwright.sources.versioned import path_exists


def write_batch(df: DataFrame, path: str, batch_id, *partition_by: str) -> None:
    (df.withColumn("batch_id", F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first committed batch.

    Dynamic partition overwrite moves a batch's partitions into place only
    when its write commits, so a ``batch_id=`` folder marks a finished batch."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not any(st.getPath().getName().startswith("batch_id=") for st in fs.listStatus(root)):
        return None
    return spark.read.parquet(path)


class WindowedLanding:
    """Land a stream of events and keep one current row per window, or per ``key`` if given.

    ``summarize(events)`` turns all events of some windows (a batch DataFrame)
    into one row per ``window_start`` or ``key``; ``export(rows, path)`` is called with the
    rows of every emission."""

    def __init__(self, spark: SparkSession, root: str, width: str,
                 summarize: Callable[[DataFrame], DataFrame],
                 export: Callable[[DataFrame, str], None] | None = None, key: str | None = None):
        self.spark, self.root, self.width = spark, root.rstrip("/"), width
        self.summarize, self.export = summarize, export
        self.windowed, self.key = key is None, key or "window_start"
        self.key_of_event = F.col(key) if key else window_start("timestamp", width)
        self.landed_path = f"{self.root}/landed"
        self.rows_path = f"{self.root}/rows"

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new events; returns them read back."""
        fresh = (batch.dropDuplicates(["source", "event_id"])
                 .withColumn("day", utc_day("timestamp")))
        landed = read_if_exists(self.spark, self.landed_path)
        if landed is not None:
            days = [r[0] for r in fresh.select("day").distinct().collect()]  # a handful of days
            seen = (landed.where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
                    .select("source", "event_id"))
            fresh = fresh.join(seen, ["source", "event_id"], "left_anti")
        write_batch(fresh, self.landed_path, batch_id, "day")
        stored = read_if_exists(self.spark, self.landed_path)
        return fresh.limit(0) if stored is None else stored.where(F.col("batch_id") == batch_id).drop("batch_id", "day")

    def _newest_batch(self, path: str) -> int:
        table = read_if_exists(self.spark, path)
        return -1 if table is None else table.agg(F.max(F.col("batch_id").cast("long"))).first()[0]

    def emit(self) -> None:
        """Write the current row of every window that changed, then export what is not exported yet."""
        newest, emitted = self._newest_batch(self.landed_path), self._newest_batch(self.rows_path)
        if newest > emitted:
            landed = read_if_exists(self.spark, self.landed_path).withColumn(
                "event_key", self.key_of_event)
            changed = landed.where(F.col("batch_id") > emitted).select("event_key").distinct()
            if self.windowed:
                landed = landed.where(F.col("day").isin(self._days_of(changed)))
            events = landed.join(changed, "event_key", "left_semi").drop("event_key", "batch_id", "day")
            write_batch(self.summarize(events), self.rows_path, newest)
        if self.export is not None:
            self._export_rest()

    def _days_of(self, windows: DataFrame) -> list:
        """The days that some windows lie on: a list short enough to pick the partitions that are read."""
        end = F.col("event_key") + width_interval(self.width) - F.expr("INTERVAL 0.000001 SECOND")
        days = F.explode(F.sequence(utc_day("event_key"), utc_day(end)))
        return [day for (day,) in windows.select(days).distinct().collect()]

    def _export_rest(self) -> None:
        rows = read_if_exists(self.spark, self.rows_path)
        if rows is None:
            return
        for (batch,) in rows.select("batch_id").distinct().orderBy("batch_id").collect():  # one for each emission
            path = f"{self.root}/csv/batch={batch}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                self.export(rows.where(F.col("batch_id") == batch).drop("batch_id"), path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one batch of a continuous query."""
        self.land(batch, batch_id)
        self.emit()

    def history(self) -> DataFrame | None:
        """Every row ever emitted, with the batch_id up to which it counts events."""
        return read_if_exists(self.spark, self.rows_path)

    def rows(self) -> DataFrame | None:
        """The current row of each window or key."""
        every = self.history()
        if every is None:
            return None
        newest = every.groupBy(self.key).agg(F.max("batch_id").alias("batch_id"))
        return every.join(newest, [self.key, "batch_id"], "left_semi").drop("batch_id")


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]):
    """Process everything available now, then stop (a bounded replay)."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_continuously(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                     every: str = "60 seconds"):
    """Start a query that handles new input at a fixed interval until it is stopped."""
    return (stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
