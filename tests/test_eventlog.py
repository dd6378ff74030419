"""Log decoding and dead letters against a plain-Python classification of
every message (a brute-force restatement of the acceptance rules)."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwright.operators import reports
from cartwright.plans import log_reports as lr
from cartwright.sources import eventlog

KINDS = eventlog.FIELD_KINDS


def _type_ok(obj, field):
    if field not in obj or obj[field] is None:
        return False
    v, kind = obj[field], KINDS[field]
    if kind == "text":
        return isinstance(v, str)
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    try:
        dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        return isinstance(v, str)
    except (AttributeError, ValueError):
        return False


def classify(value, need):
    """None when accepted, else the error class."""
    if value is None:
        return "Processing error"
    if len(value) == 0:
        return "Deserialization error"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "Deserialization error"
    if not isinstance(obj, dict):
        return "Processing error"
    fields = list(need.fields)
    if need.checked_fields and obj.get("status") in ("initiated", "success"):
        fields += list(need.checked_fields)
    return None if all(_type_ok(obj, f) for f in fields) else "Processing error"


def _log_rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "event_log.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dead_letters_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = Counter()
    for r in _log_rows(tables_dir):
        for group, topics in eventlog.CONSUMER_NEEDS.items():
            need = topics.get(r["topic"])
            if need is not None:
                err = classify(r["value"], need)
                if err:
                    expected[(group, r["topic"], r["partition"], r["offset"], err)] += 1
    got = Counter((x.consumer_group, x.source_topic, x.source_partition, x.source_offset, x.error)
                  for x in lr.dead_letters(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decoded_rows_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = _log_rows(tables_dir)
    for topic, job in ((eventlog.BEHAVIOR_TOPIC, lr.decode_behavior_events),
                       (eventlog.ORDERS_TOPIC, lr.decode_order_events),
                       (eventlog.PAYMENTS_TOPIC, lr.decode_payment_events)):
        need = eventlog.INGEST_NEEDS[topic]
        expected = {(r["partition"], r["offset"]): json.loads(r["value"].decode("utf-8"))
                    for r in rows if r["topic"] == topic and classify(r["value"], need) is None}
        got = {(x.source_partition, x.source_offset): x for x in job(spark, tables_dir).collect()}
        assert set(got) == set(expected), topic
        for pos, obj in expected.items():
            row = got[pos]
            for col in eventlog.TOPIC_COLUMNS[topic]:
                if col == "timestamp":
                    continue
                want = obj.get(col) if _type_ok(obj, col) else None
                have = getattr(row, col)
                if want is None or have is None:
                    assert want is None and have is None, (topic, pos, col, want, have)
                elif KINDS[col] == "number":
                    assert abs(float(have) - float(want)) <= 0.005 + 1e-9, (topic, pos, col)
                else:
                    assert have == want, (topic, pos, col)


def test_every_message_is_accepted_or_rejected(spark, sf001):
    from cartwright.sources.tables import read_table
    counts = eventlog.ingest_counts(read_table(spark, sf001, "event_log")).collect()
    assert all(r.accepted + r.rejected == r.messages for r in counts)
    assert {r.topic for r in counts} == set(eventlog.SUBSCRIBED)


@pytest.mark.parametrize("name", ["topic_volume", "partition_distribution"])
def test_traffic_matches_sql(spark, sf001, name):
    from tests.helpers import assert_matches_sql
    assert_matches_sql(getattr(lr, name)(spark, sf001), sf001, name)


def test_published_events_parse_back_to_their_rows(spark, odd):
    import decimal
    msgs = lr.publish_events(spark, odd).collect()
    rows = {}
    for name, (topic, key) in {"behavior_events": ("shop.user.behavior", "user_id"),
                               "order_events": ("shop.orders", "order_id"),
                               "payment_events": ("shop.payments", "order_id")}.items():
        for r in pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist():
            want = {}
            for c, v in r.items():
                if v is None:
                    continue
                if isinstance(v, dt.datetime):
                    v = v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
                elif isinstance(v, decimal.Decimal):
                    v = float(v)
                want[c] = v
            rows.setdefault((topic, r[key]), Counter())[json.dumps(want, sort_keys=True)] += 1
    got = {}
    for m in msgs:
        obj = {k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and k in
                   ("price", "unit_price", "order_total", "amount") else v)
               for k, v in json.loads(m.value).items()}
        got.setdefault((m.topic, m.key), Counter())[json.dumps(obj, sort_keys=True)] += 1
    assert got == rows


def test_published_alerts_parse_back(spark, sf001):
    from cartwright.plans import event_reports as er
    alerts = {(a.alert_id, a.alert_time): a for a in er.fraud_alerts(spark, sf001).collect()}
    msgs = lr.publish_alerts(spark, sf001).collect()
    assert len(msgs) == len(alerts)
    for m in msgs:
        obj = json.loads(m.value)
        assert m.topic == "shop.fraud.alerts" and m.key == obj["user_id"]
        t = dt.datetime.fromtimestamp(decimal_seconds(obj["raised_at"]), dt.timezone.utc)
        a = alerts[(obj["alert_id"], t.replace(tzinfo=None))]
        assert (obj["rule"], obj["severity"], obj["detail"]) == (a.rule, a.severity, a.detail)
        assert abs(obj["amount"] - float(a.amount)) < 1e-9


def decimal_seconds(x):
    return round(float(x), 6)


def test_one_whole_json_object_with_a_full_time_is_accepted(spark):
    """Hand-written messages, made up for this test."""
    body = '"status": "placed", "event_id": "e"'
    messages = {
        f'{{"timestamp": "2026-03-01T10:00:00Z", {body}}}': None,
        f'{{"timestamp": "2026-03-01T10:00:00Z", {body}, "status": "packed"}}': None,
        f'{{"timestamp": "2026-03-01T10:00:00Z", {body}}} x': eventlog.DESERIALIZATION_ERROR,
        f'{{"timestamp": "2026-03-01T10:00:00Z", {body}}}, {{}}': eventlog.DESERIALIZATION_ERROR,
        f'{{"timestamp": "2026-03-01T10:00:00Z", {body}}}] x': eventlog.DESERIALIZATION_ERROR,
        f'{{"timestamp": "2026", {body}}}': eventlog.PROCESSING_ERROR,
        f'{{"timestamp": "12:00", {body}}}': eventlog.PROCESSING_ERROR,
        f'{{"timestamp": "2026-03-01T10:00:00", {body}}}': eventlog.PROCESSING_ERROR,
        "[1]": eventlog.PROCESSING_ERROR,
    }
    log = spark.createDataFrame(
        [(None, value.encode(), eventlog.ORDERS_TOPIC, 0, at, dt.datetime(2026, 3, 1)) for at, value in enumerate(messages)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    needs = {"fraud": {eventlog.ORDERS_TOPIC: eventlog.CONSUMER_NEEDS["fraud"][eventlog.ORDERS_TOPIC]}}
    found = {row["source_offset"]: row["error"] for row in eventlog.dead_letters(log, needs).collect()}
    assert {value: found.get(at) for at, value in enumerate(messages)} == messages
    health = {row["consumer_group"]: row for row in eventlog.consumer_health(log).collect()}
    assert (health["fraud"]["processed"], health["fraud"]["rejected"]) == (2, 7)
    lags = eventlog.late_arrivals(log).first()
    assert lags["messages"] == 2 and lags["over_1m"] == 0


MESSAGE = ('{"event_id": %s, "timestamp": "2026-03-01T%s:00Z", "status": "placed", "order_total": %s, "quantity": 1,'
           ' "product_id": "p", "category": "c", "warehouse_id": "w"}')


def made_up_log(spark, rows):
    """A log of orders made up for the test: rows of text and arrival time."""
    return spark.createDataFrame([(None, value.encode(), "shop.orders", 0, offset, dt.datetime.fromisoformat(f"2026-03-01T{at}:00+00:00"))
                                  for offset, (value, at) in enumerate(rows)],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_corrections_report_what_a_written_window_missed(spark):
    log = made_up_log(spark, [
        (MESSAGE % ('"a"', "10:05", "10.5"), "10:06"), (MESSAGE % ('"b"', "10:59", "2"), "11:10"),  # in time
        (MESSAGE % ('"c"', "10:30", "4"), "11:11"), (MESSAGE % ('"a"', "10:05", "10.5"), "12:00"),  # late; a replay
        (MESSAGE % ("null", "11:30", "1"), "11:31"), (MESSAGE % ("null", "11:30", "1"), "11:32")])  # two without an id
    orders = eventlog.arrived_events(log, eventlog.ORDERS_TOPIC)
    assert orders.count() == 5
    behavior = eventlog.arrived_events(log, eventlog.BEHAVIOR_TOPIC)
    row, = reports.late_window_corrections(behavior, orders).collect()
    assert (row["late_events"], row["written_behavior_events"], row["written_order_events"]) == (1, 0, 2)
    assert (float(row["written_revenue"]), row["order_events"], float(row["total_revenue"])) == (12.5, 3, 16.5)


def test_schema_profile_tells_json_types_apart(spark):
    log = made_up_log(spark, [('{"n": 1, "N": -20000000000000000000, "n ": null}', "10:00"), (' {"n": 1.0, "x": [1]} ', "11:00"),
                              ('{"n": "1", "n": 2}', "12:00"), ("{}", "13:00"), ("{} x", "13:00"), ("[1]", "13:00")])
    found = {(row["field"], row["json_type"]): (row["messages"], row["share"], row["first_seen"].minute, row["last_seen"] > row["first_seen"])
             for row in eventlog.schema_profile(log).collect()}
    assert found == {("n", "integer"): (2, 0.5, 0, True), ("N", "integer"): (1, 0.25, 0, False), ("n ", "null"): (1, 0.25, 0, False),
                     ("n", "number"): (1, 0.25, 0, False), ("x", "array"): (1, 0.25, 0, False)}


def test_numbers_are_integers_if_written_with_digits_only(spark):
    written = {"20000000000000000000.0": "number", "1" * 45: "integer", "-7": "integer", "1e2": "number", "5.0": "number"}
    log = made_up_log(spark, [(f'{{"f{at}": {number}}}', "10:00") for at, number in enumerate(written)])
    found = {row["field"]: row["json_type"] for row in eventlog.schema_profile(log).collect()}
    assert found == {f"f{at}": kind for at, kind in enumerate(written.values())}


AMOUNTS = {"10.5": True, "9999999999999999.99": True, "1e17": False, "1e40": False, "-1e17": False, "1" * 21: False}


def test_amounts_too_large_for_money_are_rejected_by_all_readers(spark):
    log = made_up_log(spark, [(MESSAGE % (f'"{at}"', "10:05", amount), "10:06") for at, amount in enumerate(AMOUNTS)])
    fits = {at for at, fit in enumerate(AMOUNTS.values()) if fit}
    decoded = {row["source_offset"]: row["order_total"] for row in eventlog.decode_events(log, eventlog.ORDERS_TOPIC).collect()}
    assert set(decoded) == fits and None not in decoded.values()
    counts = eventlog.ingest_counts(log).first()
    assert (counts["accepted"], counts["rejected"]) == (len(fits), len(AMOUNTS) - len(fits))
    dead = [row for row in eventlog.dead_letters(log).collect() if row["consumer_group"] == "analytics"]
    assert {row["source_offset"] for row in dead} == set(range(len(AMOUNTS))) - fits
    # an optional amount that does not fit is null
    unit = log.withColumn("value", F.replace(F.col("value").cast("string"), F.lit('"quantity"'), F.lit('"unit_price": 1e17, "quantity"')).cast("binary"))
    assert {row["unit_price"] for row in eventlog.decode_events(unit, eventlog.ORDERS_TOPIC).collect()} == {None}


@pytest.mark.parametrize("topic", eventlog.SUBSCRIBED)
def test_each_message_is_parsed_once(spark, sf001, topic):
    from cartwright.sources.tables import read_table
    log = read_table(spark, sf001, "event_log")
    for job in (eventlog.decode_events(log, topic), eventlog.dead_letters(log), eventlog.ingest_counts(log)):
        plan = job._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parse_json(") + plan.count("parseJson(") == 1
