"""Streams equal their batch jobs, and a restart repeats nothing."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright.operators import journeys
from cartwright.operators.events import payment_usable
from cartwright.plans import event_reports as er
from cartwright.session import work_folder
from cartwright.streaming import jobs
from tests.helpers import assert_matches_sql, rows_of_spark


def _same(stream_df, batch_df):
    stream_rows = rows_of_spark(stream_df.select(*batch_df.columns))
    assert Counter(stream_rows) == Counter(rows_of_spark(batch_df))


@pytest.mark.parametrize("stream, batch", [
    ("stream_analytics_export", "analytics_summary"),
    ("stream_inventory_export", "inventory_summary"),
    ("stream_fraud_alerts", "fraud_alerts"),
    ("stream_fraud_monitor", "fraud_window_summary"),
])
def test_stream_equals_batch_and_restart_repeats_nothing(spark, odd, stream, batch):
    root = work_folder(spark, f"test-{stream}")
    first = getattr(jobs, stream)(spark, odd, root=root)
    _same(first, getattr(er, batch)(spark, odd))
    again = getattr(jobs, stream)(spark, odd, root=root)  # resumes from the checkpoint
    _same(again, getattr(er, batch)(spark, odd))


def test_ingest_counts_every_message_once(spark, odd):
    root = work_folder(spark, "test-ingest")
    first = {r.topic: r for r in jobs.ingest_event_log(spark, odd, root=root).collect()}
    again = {r.topic: r for r in jobs.ingest_event_log(spark, odd, root=root).collect()}
    log = spark.read.parquet(f"{odd}/event_log.parquet")
    expected = {r.topic: r["count"] for r in log.groupBy("topic").count().collect()}
    for topic, row in first.items():
        assert row.messages == expected[topic] == row.accepted + row.rejected
        assert again[topic] == row
    assert "shop.fraud.alerts" not in first


@pytest.fixture
def split_tables(spark, odd, tmp_path):
    """The event tables as folders of several files; the last one is held back until ``add_rest`` is called."""
    names = ("behavior_events", "order_events", "payment_events")
    parts = {name: spark.read.parquet(f"{odd}/{name}.parquet").repartition(4, "event_id").cache() for name in names}
    for name, rows in parts.items():
        numbered = rows.withColumn("file", F.spark_partition_id())
        for number in range(3):
            numbered.where(F.col("file") == number).drop("file").coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/{name}.parquet")

    def add_rest():
        for name, rows in parts.items():
            rows.withColumn("file", F.spark_partition_id()).where("file = 3").drop("file").coalesce(1).write.mode(
                "append").parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), add_rest


@pytest.mark.parametrize("stream, batch", [("stream_analytics_export", "analytics_summary"),
                                           ("stream_fraud_monitor", "fraud_window_summary")])
def test_files_in_any_order_and_later_ones_count_in_every_window(spark, split_tables, stream, batch):
    tables, add_rest = split_tables
    root = work_folder(spark, f"test-files-{stream}")
    run = getattr(jobs, stream)
    _same(run(spark, tables, root=root, files_per_trigger=1), getattr(er, batch)(spark, tables))
    add_rest()
    _same(run(spark, tables, root=root, files_per_trigger=1), getattr(er, batch)(spark, tables))


def test_an_export_cut_off_by_a_crash_is_repeated(spark, odd, monkeypatch):
    root = work_folder(spark, "test-crash")

    def crash(*_, **__):
        raise RuntimeError("lost the export")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "export_csv", crash)
        with pytest.raises(RuntimeError):
            jobs.stream_inventory_export(spark, odd, root=root)
    rows = jobs.stream_inventory_export(spark, odd, root=root)
    assert spark.read.option("header", True).csv(f"{root}/csv/*").count() == rows.count() > 0


def test_one_current_row_per_order_whatever_the_batches(spark, split_tables):
    tables, add_rest = split_tables
    roots = [work_folder(spark, name) for name in ("test-order-status", "test-order-payments")]
    for grow in (lambda: None, add_rest):  # the second time, a resumed run finds new files
        grow()
        _same(jobs.stream_order_status(spark, tables, roots[0], files_per_trigger=1), er.order_current_status(spark, tables))
        found = jobs.stream_order_payments(spark, tables, roots[1], files_per_trigger=1)
        orders, payments = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("order_events", "payment_events"))
        _same(found, journeys.order_payments(orders, payments))


def test_order_payments_match_reference_sql(spark, odd):
    found = jobs.stream_order_payments(spark, odd)
    assert_matches_sql(found.select("order_id", "placed_at", "cancelled", "order_total", "payments", "paid_at", "paid",
                                    "refunded"), odd, "stream_order_payments")


def test_unsettled_payments_whatever_the_batches(spark, odd, split_tables):
    assert_matches_sql(jobs.stream_unsettled_payments(spark, odd), odd, "unsettled_payments")
    tables, add_rest = split_tables
    root = work_folder(spark, "test-unsettled")
    for grow in (lambda: None, add_rest, lambda: None):  # later files may settle payments; the third run finds nothing new
        grow()
        found = jobs.stream_unsettled_payments(spark, tables, root=root, files_per_trigger=1)
        _same(found, jobs.stream_unsettled_payments(spark, tables))
    assert found.count() > 0


def test_a_running_export_equals_the_batch_job_and_reads_only_changed_days(spark, split_tables, monkeypatch):
    tables, add_rest = split_tables
    root = work_folder(spark, "test-continuous")
    query, exported = jobs.export_analytics_continuously(spark, tables, root, every="1 second")
    try:
        query.processAllAvailable()
        _same(exported.rows(), er.analytics_summary(spark, tables))
        add_rest()
        query.processAllAvailable()
        _same(exported.rows(), er.analytics_summary(spark, tables))
    finally:
        query.stop()
    late = spark.read.parquet(f"{tables}/order_events.parquet").limit(1).withColumns({"event_id": F.lit("new"), "source": F.lit("order_events")})
    landing = jobs.WindowedLanding(spark, root, "1 hour", lambda events: events)
    landing.land(late, 1_000)
    seen = []
    landing.summarize = lambda events: seen.append(events._jdf.queryExecution().executedPlan().toString()) or events.limit(0)
    landing.emit()
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", seen[0])
    assert any(re.findall(r"20\d\d-\d\d-\d\d|= (\d{5})\)", x) and "day" in x for x in filters), filters


def test_the_fraud_monitor_writes_alerts_exports_and_dead_letters(spark, odd, monkeypatch):
    root = work_folder(spark, "test-outputs")
    jobs.stream_fraud_monitor(spark, odd, root=root)
    alerts = {row["alert_id"]: row for row in er.fraud_alerts(spark, odd).collect()}
    exported = spark.read.parquet(f"{root}/alert_exports").collect()
    assert {row["alert_id"]: (row["user_id"], row["rule"], row["amount"]) for row in exported} == {
        name: (row["user_id"], row["rule"], row["amount"]) for name, row in alerts.items()}
    messages = spark.read.parquet(f"{root}/alerts_topic").collect()
    assert {json.loads(row["value"])["alert_id"]: row["key"] for row in messages} == {
        name: row["user_id"] for name, row in alerts.items()}
    dead = spark.read.parquet(f"{root}/dead_letters")
    payments = spark.read.parquet(f"{odd}/payment_events.parquet").dropDuplicates(["event_id"])
    assert dead.count() == payments.where(~payment_usable()).count() > 0

    sent = []
    monkeypatch.setattr(jobs, "write_messages", lambda messages, bootstrap_servers: sent.extend(messages.collect()))
    jobs.stream_fraud_alerts(spark, odd, bootstrap_servers="broker:9092")
    assert {row["key"] for row in sent} == {row["key"] for row in messages} and len(sent) == len(messages)
