"""Streaming jobs over the event tables and the message log.

Each job reads its inputs as streams, processes everything available (a
bounded replay, ``availableNow``), summarises the windows that changed and
returns its output table read back.  ``export_analytics_continuously`` does
the same every minute in a long-running query.  Every job keeps its checkpoint and tables under one folder; passing the same folder again
resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.functions.windows import DEFAULT_WINDOW, utc_wall_clock
from cartwright.operators import fraud as fr
from cartwright.operators import activity, journeys, summaries
from cartwright.operators.events import payment_usable
from cartwright.schemas import MONEY, PAYMENT
from cartwright.session import work_folder
from cartwright.sources import eventlog
from cartwright.sources.csvio import export_csv
from cartwright.sources.publish import write_messages
from cartwright.sources.tables import table_path
from cartwright.streaming.landing import WindowedLanding, read_if_exists, run_available, run_continuously, write_batch
from cartwright.streaming.sources import EVENT_SCHEMAS, read_event_stream, read_topics, tagged_union

BEHAVIOR_COLUMNS = {"event_id": "string", "timestamp": "timestamp", "user_id": "string",
                    "action": "string", "product_id": "string", "category": "string",
                    "device": "string", "country": "string"}
ORDER_COLUMNS = {"event_id": "string", "timestamp": "timestamp", "order_id": "string",
                 "product_id": "string", "category": "string", "quantity": "bigint",
                 "order_total": MONEY.simpleString(), "status": "string", "warehouse_id": "string"}


def _streams(spark: SparkSession, tables_dir: str, names: list[str], files_per_trigger=None):
    return {n: read_event_stream(spark, table_path(tables_dir, n), EVENT_SCHEMAS[n], files_per_trigger)
            for n in names}


def _of(landed: DataFrame, source: str) -> DataFrame:
    return landed.where(F.col("source") == source)


def _export_rows(rows: DataFrame, path: str) -> None:
    export_csv(rows.orderBy("window_start"), path, mode="overwrite")


# ---------------------------------------------------------------- window exports

def _analytics(spark: SparkSession, tables_dir: str, width: str, root: str,
               files_per_trigger: int | None = None) -> tuple[DataFrame, WindowedLanding]:
    columns = {**BEHAVIOR_COLUMNS, **ORDER_COLUMNS}
    stream = tagged_union(_streams(spark, tables_dir, ["behavior_events", "order_events"],
                                   files_per_trigger), columns)

    def summarize(landed: DataFrame) -> DataFrame:
        return summaries.analytics_summary(_of(landed, "behavior_events"), _of(landed, "order_events"), width)

    return stream, WindowedLanding(spark, root, width, summarize, _export_rows)


def stream_analytics_export(spark: SparkSession, tables_dir: str, width: str = DEFAULT_WINDOW,
                            root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream behaviour and order events into analytics summary rows, one
    current row per window, and export them as CSV."""
    root = root or work_folder(spark, "analytics-export")
    stream, landing = _analytics(spark, tables_dir, width, root, files_per_trigger)
    run_available(stream, f"{root}/checkpoint", landing.land)
    landing.emit()
    return landing.rows()


def export_analytics_continuously(spark: SparkSession, tables_dir: str, root: str, width: str = DEFAULT_WINDOW,
                                  every: str = "60 seconds") -> tuple[StreamingQuery, WindowedLanding]:
    """Start the analytics export as a query that runs until it is stopped.

    Every minute it exports the current rows of the windows that new events changed.  Returns
    the query, and the landing whose ``rows`` are the summary so far."""
    stream, landing = _analytics(spark, tables_dir, width, root)
    return run_continuously(stream, f"{root}/checkpoint", landing.process, every), landing


def stream_inventory_export(spark: SparkSession, tables_dir: str, width: str = DEFAULT_WINDOW,
                            root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream order events into inventory summary rows, one per window."""
    root = root or work_folder(spark, "inventory-export")
    stream = tagged_union(_streams(spark, tables_dir, ["order_events"], files_per_trigger), ORDER_COLUMNS)
    landing = WindowedLanding(spark, root, width, lambda landed: summaries.inventory_summary(landed, width),
                              _export_rows)
    run_available(stream, f"{root}/checkpoint", landing.land)
    landing.emit()
    return landing.rows()


# ---------------------------------------------------------------- one current row per order

def _upsert_orders(spark: SparkSession, tables_dir: str, tables: list[str], columns: dict[str, str],
                   summarize: Callable[[DataFrame], DataFrame], root: str, files_per_trigger: int | None) -> DataFrame:
    """Keep one current row per order: every batch replaces the rows of the orders that it has events of."""
    stream = tagged_union(_streams(spark, tables_dir, tables, files_per_trigger), columns)
    landing = WindowedLanding(spark, root, DEFAULT_WINDOW, summarize, key="order_id")
    run_available(stream, f"{root}/checkpoint", landing.process)
    landing.emit()  # what a run that was cut off had landed
    return landing.rows()


def stream_order_status(spark: SparkSession, tables_dir: str, root: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The current status of every order, kept up to date as its events arrive."""
    return _upsert_orders(spark, tables_dir, ["order_events"], ORDER_COLUMNS, activity.order_current_status,
                          root or work_folder(spark, "order-status"), files_per_trigger)


def stream_order_payments(spark: SparkSession, tables_dir: str, root: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Join the order and payment streams: one row per order with when it was placed and paid, and what was paid."""
    def summarize(landed: DataFrame) -> DataFrame:
        return journeys.order_payments(_of(landed, "order_events"), _of(landed, "payment_events"))

    return _upsert_orders(spark, tables_dir, ["order_events", "payment_events"], {**PAYMENT_COLUMNS, **ORDER_COLUMNS},
                          summarize, root or work_folder(spark, "order-payments"), files_per_trigger)


# ---------------------------------------------------------------- fraud

PAYMENT_COLUMNS = {f.name: f.dataType.simpleString() for f in PAYMENT.fields}


class AlertPublisher:
    """Raise alerts for newly landed payments, publish them keyed by user and
    append export rows; every output is written under the batch's id.

    With ``bootstrap_servers`` the messages go to Kafka's alerts topic, at least once."""

    def __init__(self, spark: SparkSession, root: str, bootstrap_servers: str | None = None):
        self.spark, self.root, self.bootstrap_servers = spark, root, bootstrap_servers

    def publish(self, new_payments: DataFrame, batch_id) -> None:
        alerts = fr.fraud_alerts(new_payments, keep_event_id=True).cache()
        write_batch(alerts, f"{self.root}/alerts", batch_id)
        if self.bootstrap_servers:
            write_messages(fr.alert_messages(alerts), bootstrap_servers=self.bootstrap_servers)
        else:
            write_batch(fr.alert_messages(alerts), f"{self.root}/alerts_topic", batch_id)
        export = alerts.select(utc_wall_clock(F.current_timestamp()).alias("timestamp"),
                               *[c for c in fr.ALERT_COLUMNS])
        write_batch(export, f"{self.root}/alert_exports", batch_id)
        alerts.unpersist()

    def alerts(self) -> DataFrame:
        out = read_if_exists(self.spark, f"{self.root}/alerts")
        if out is None:
            return self.spark.createDataFrame([], fr.ALERT_SCHEMA)
        return out.select(*fr.ALERT_COLUMNS)


def stream_fraud_alerts(spark: SparkSession, tables_dir: str, root: str | None = None,
                        files_per_trigger: int | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Raise and publish alerts as payments arrive; replays give one alert
    and a restart never repeats one."""
    root = root or work_folder(spark, "fraud-alerts")
    stream = tagged_union(_streams(spark, tables_dir, ["payment_events"], files_per_trigger),
                          PAYMENT_COLUMNS)
    landing = WindowedLanding(spark, root, DEFAULT_WINDOW, lambda df: df)
    publisher = AlertPublisher(spark, root, bootstrap_servers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(landing.land(batch, batch_id), batch_id)

    run_available(stream, f"{root}/checkpoint", handle)
    return publisher.alerts()


def stream_fraud_monitor(spark: SparkSession, tables_dir: str, width: str = DEFAULT_WINDOW,
                         root: str | None = None, files_per_trigger: int | None = None,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """The fraud monitor as one stream: alerts published as payments arrive,
    rejected payments to the dead-letter table, one report row per window."""
    root = root or work_folder(spark, "fraud-monitor")
    columns = {**PAYMENT_COLUMNS, **{c: t for c, t in ORDER_COLUMNS.items() if c not in PAYMENT_COLUMNS}}
    stream = tagged_union(_streams(spark, tables_dir, ["payment_events", "order_events"],
                                   files_per_trigger), columns)

    def summarize(landed: DataFrame) -> DataFrame:
        payments = _of(landed, "payment_events")
        return fr.fraud_window_summary(payments, _of(landed, "order_events"),
                                       fr.fraud_alerts(payments), width)

    landing = WindowedLanding(spark, root, width, summarize)
    publisher = AlertPublisher(spark, root, bootstrap_servers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = landing.land(batch, batch_id)
        payments = _of(fresh, "payment_events")
        publisher.publish(payments, batch_id)
        rejected = payments.where(~payment_usable()).select(
            F.lit("fraud").alias("consumer_group"), F.lit(eventlog.PAYMENTS_TOPIC).alias("source_topic"),
            F.lit(None).cast("int").alias("source_partition"), F.lit(None).cast("bigint").alias("source_offset"),
            F.col("timestamp").alias("failed_at"), F.lit(eventlog.PROCESSING_ERROR).alias("error"),
            F.to_json(F.struct(*[F.col(c) for c in PAYMENT_COLUMNS])).alias("original_message"))
        write_batch(rejected, f"{root}/dead_letters", batch_id)

    run_available(stream, f"{root}/checkpoint", handle)
    landing.emit()
    return landing.rows()


def stream_unsettled_payments(spark: SparkSession, tables_dir: str, within: str = "30 minutes", root: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Watch payments for those that neither succeed nor fail in time.

    Every batch stores one part per payment it has events of.  Parts add up to the same outcome in
    any order, so nothing is too late to count and no event is read twice; a batch that is repeated
    after a crash replaces its own parts.
    """
    root = root or work_folder(spark, "unsettled-payments")
    stream = _streams(spark, tables_dir, ["payment_events"], files_per_trigger)["payment_events"]
    run_available(stream, f"{root}/checkpoint",
                  lambda batch, batch_id: write_batch(activity.payment_outcomes(batch), f"{root}/outcomes", batch_id))
    parts = read_if_exists(spark, f"{root}/outcomes")
    if parts is None:  # no event yet
        parts = activity.payment_outcomes(spark.createDataFrame([], PAYMENT))
    return activity.unsettled_payments(activity.merged_outcomes(parts), within)


# ---------------------------------------------------------------- log ingest

def ingest_event_log(spark: SparkSession, tables_dir: str, root: str | None = None,
                     bootstrap_servers: str | None = None) -> DataFrame:
    """Land the log: typed tables per subscribed topic and a dead-letter
    table; returns messages, accepted and rejected per topic."""
    root = root or work_folder(spark, "ingest")
    stream = read_topics(spark, list(eventlog.SUBSCRIBED), bootstrap_servers,
                         log_path=table_path(tables_dir, "event_log"))
    tables = {eventlog.BEHAVIOR_TOPIC: "behavior_events", eventlog.ORDERS_TOPIC: "order_events",
              eventlog.PAYMENTS_TOPIC: "payment_events"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        for topic, name in tables.items():
            write_batch(eventlog.decode_events(batch, topic), f"{root}/{name}", batch_id)
        write_batch(eventlog.dead_letters(batch, {"ingest": eventlog.INGEST_NEEDS}),
                    f"{root}/dead_letters", batch_id)
        batch.unpersist()

    run_available(stream, f"{root}/checkpoint", handle)
    parts = []
    for topic, name in tables.items():
        landed = read_if_exists(spark, f"{root}/{name}")
        if landed is not None:
            parts.append(landed.select(F.lit(topic).alias("topic"), F.lit(1).alias("a"), F.lit(0).alias("r")))
    dead = read_if_exists(spark, f"{root}/dead_letters")
    if dead is not None:
        parts.append(dead.select(F.col("source_topic").alias("topic"), F.lit(0).alias("a"), F.lit(1).alias("r")))
    if not parts:
        return spark.createDataFrame([], "topic string, messages bigint, accepted bigint, rejected bigint")
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                     F.sum("a").cast("bigint").alias("accepted"),
                                     F.sum("r").cast("bigint").alias("rejected"))
