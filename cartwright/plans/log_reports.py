"""Jobs over the raw message log (``event_log`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import fraud, reports
from cartwright.session import work_folder
from cartwright.sources import eventlog, publish, repair
from cartwright.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log")


def decode_behavior_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.decode_events(_log(spark, tables_dir), eventlog.BEHAVIOR_TOPIC)


def decode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.decode_events(_log(spark, tables_dir), eventlog.ORDERS_TOPIC)


def decode_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.decode_events(_log(spark, tables_dir), eventlog.PAYMENTS_TOPIC)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what the consumer groups reject to a table of its own; returns the table."""
    path = f"{work_folder(spark, 'dead-letters')}/dead_letters"
    eventlog.dead_letters(_log(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def consumer_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.consumer_health(_log(spark, tables_dir))


def topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.topic_volume(_log(spark, tables_dir))


def partition_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.partition_distribution(_log(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eventlog.late_arrivals(_log(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three event tables to the log sink as keyed JSON messages;
    returns the messages read back."""
    path = f"{work_folder(spark, 'publish-events')}/log"
    tables = {name: read_table(spark, tables_dir, name) for name in publish.EVENT_TOPICS}
    publish.write_messages(publish.publish_events(tables), path)
    return spark.read.parquet(path).select("topic", "key", "value")


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every fraud alert to the alerts topic keyed by user; returns
    the messages read back."""
    path = f"{work_folder(spark, 'publish-alerts')}/log"
    alerts = fraud.fraud_alerts(read_table(spark, tables_dir, "payment_events"))
    publish.write_messages(fraud.alert_messages(alerts), path, partitions=1)
    return spark.read.parquet(path).select("topic", "key", "value")


def event_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and JSON types the messages of each topic carry, and since when."""
    return eventlog.schema_profile(_log(spark, tables_dir))


def arrived_events(spark: SparkSession, tables_dir: str, *topics: str) -> list[DataFrame]:
    """The distinct events of the log's ``topics`` with their arrival, written once so that jobs can read them often."""
    folder, found = work_folder(spark, "arrived-events"), []
    for topic in topics:
        eventlog.arrived_events(_log(spark, tables_dir), topic).write.parquet(f"{folder}/{topic}")
        found.append(spark.read.parquet(f"{folder}/{topic}"))
    return found


def late_window_corrections(spark: SparkSession, tables_dir: str, allowance: str = "10 minutes") -> DataFrame:
    """Hourly windows whose exported row missed events that arrived after it was written."""
    return reports.late_window_corrections(
        *arrived_events(spark, tables_dir, eventlog.BEHAVIOR_TOPIC, eventlog.ORDERS_TOPIC), allowance=allowance)


def recover_dead_letters(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Send rejected messages back to their topics where numbers as text were their only fault.

    Under ``folder`` (a new one if none is given) ``log`` gets the repaired messages with their old keys,
    and ``quarantine`` all other rejected messages as they came.  Returns what was sent, by its old place."""
    folder = folder or work_folder(spark, "recover-dead-letters")
    repair.repaired_letters(_log(spark, tables_dir)).write.parquet(f"{folder}/rejected")
    letters = spark.read.parquet(f"{folder}/rejected")
    (letters.where("NOT recovered").select("key", F.col("received").alias("value"), "topic", "partition", "offset", "timestamp")
     .write.parquet(f"{folder}/quarantine"))
    recovered = letters.where("recovered")
    publish.write_messages(recovered.select("topic", "key", "value"), f"{folder}/log")
    return recovered.select("topic", "partition", "offset", "event_id", "repaired", F.col("value").cast("string").alias("value"))
