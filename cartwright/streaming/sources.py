"""Streaming sources: event tables and the message log.

In production the log is a Kafka topic set (``read_topics``); a folder of
Parquet files in the log's shape is the offline replay and what the tests
use.  Event tables are read as file streams with their declared schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.schemas import BEHAVIOR, LOG, ORDER, PAYMENT

EVENT_SCHEMAS = {"behavior_events": BEHAVIOR, "order_events": ORDER, "payment_events": PAYMENT}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table: its folder, or, for a table stored as one
    file, the file's folder filtered to that file name."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_event_stream(spark: SparkSession, path: str, schema: StructType,
                      files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, path, schema, files_per_trigger)


def read_topics(spark: SparkSession, topics: list[str], bootstrap_servers: str | None = None,
                log_path: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """The log as a stream: from Kafka when servers are given, else from a
    folder of log-shaped Parquet files.  Other topics are filtered out."""
    if bootstrap_servers:
        stream = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", starting_offsets).load()
                  .select(*[f.name for f in LOG.fields]))
    else:
        stream = stream_files(spark, log_path, LOG)
    return stream.where(F.col("topic").isin(*topics))


def tagged_union(streams: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Union of event streams with different schemas into one shape: a
    ``source`` tag plus ``columns`` (name -> type), NULL where absent."""
    parts = []
    for source, df in streams.items():
        have = set(df.columns)
        parts.append(df.select(F.lit(source).alias("source"), *[
            (F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]))
    return reduce(DataFrame.unionByName, parts)
