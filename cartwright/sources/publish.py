"""Publish events and alerts as keyed JSON messages.

A message is ``topic, key, value``: behaviour events are keyed by user and
orders and payments by order, so one key always lands in one log partition
and keeps its order.  ``value`` holds the row's non-null columns: text as is,
time as ISO-8601 UTC ending in ``Z`` with six fraction digits, money and
counts as JSON numbers.  The sink is Kafka (``acks=all``) when brokers are
configured; otherwise a Parquet folder in the log's shape, partitioned by a
hash of the key just as the broker would partition it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.eventlog import BEHAVIOR_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC

EVENT_TOPICS = {"behavior_events": (BEHAVIOR_TOPIC, "user_id"),
                "order_events": (ORDERS_TOPIC, "order_id"),
                "payment_events": (PAYMENTS_TOPIC, "order_id")}


def event_messages(events: DataFrame, topic: str, key: str) -> DataFrame:
    """One message per event row, replays included."""
    cols = []
    for f in events.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        cols.append(c.alias(f.name))
    # to_json leaves out NULL fields, so the object holds exactly the non-null columns.
    return events.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"),
                         F.to_json(F.struct(*cols)).alias("value"))


def publish_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Messages for every row of the given event tables."""
    return reduce(DataFrame.unionByName, [event_messages(df, *EVENT_TOPICS[name])
                                          for name, df in tables.items()])


def write_messages(messages: DataFrame, path: str | None = None, bootstrap_servers: str | None = None,
                   partitions: int = 6) -> None:
    """Write messages to Kafka with acknowledgement from all replicas, or to
    a log-shaped Parquet folder partitioned by key hash."""
    if bootstrap_servers:
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("kafka.acks", "all").save())
        return
    keyed = messages.withColumn(
        "partition", F.when(F.col("key").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int"))
    keyed.write.mode("append").partitionBy("topic", "partition").parquet(path)
