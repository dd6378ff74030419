"""Recovered messages against a plain-Python repair of every rejected message."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from cartwright.plans import log_reports
from cartwright.session import work_folder
from cartwright.sources import eventlog, repair
from tests.test_eventlog import classify

FIELDS = ("price", "quantity", "unit_price", "order_total", "amount", "account_age_days")
JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def plain_repair(value, need):
    """The repaired object and its changed fields; None for a message that stays in quarantine."""
    if classify(value, need) is None:
        return None
    try:
        message = json.loads((value or b"").decode())
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    changed = sorted(f for f in FIELDS if isinstance(message.get(f), str) and JSON_NUMBER.fullmatch(message[f].strip()))
    message |= {f: json.loads(message[f]) for f in changed}
    return (message, ",".join(changed)) if classify(json.dumps(message).encode(), need) is None else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recovered_messages_match_a_plain_repair(spark, request, folder):
    tables_dir, out = request.getfixturevalue(folder), work_folder(spark, "test-recovery")
    rows = [r for r in pq.read_table(os.path.join(tables_dir, "event_log.parquet")).to_pylist() if r["topic"] in eventlog.SUBSCRIBED]
    rejected = {(r["topic"], r["partition"], r["offset"]): r for r in rows
                if classify(r["value"], eventlog.INGEST_NEEDS[r["topic"]]) is not None}
    expected = {place: found for place, r in rejected.items() if (found := plain_repair(r["value"], eventlog.INGEST_NEEDS[r["topic"]]))}
    got = log_reports.recover_dead_letters(spark, tables_dir, out).collect()
    assert {(r["topic"], r["partition"], r["offset"]): (json.loads(r["value"]), r["repaired"]) for r in got} == expected
    assert all(r["event_id"] == json.loads(r["value"]).get("event_id") for r in got)
    if folder == "sf001":
        assert expected
    kept = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert {p: (k and bytes(k), v if v is None else bytes(v)) for p, (k, v) in kept.items()} == {
        p: (r["key"], r["value"]) for p, r in rejected.items() if p not in expected}
    if expected:
        sent = [(r["topic"], r["key"] and bytes(r["key"]), json.dumps(json.loads(bytes(r["value"])), sort_keys=True))
                for r in spark.read.parquet(f"{out}/log").collect()]
        wanted = [(p[0], rejected[p]["key"], json.dumps(message, sort_keys=True)) for p, (message, _) in expected.items()]
        assert sorted(sent, key=str) == sorted(wanted, key=str)


def test_a_repair_changes_nothing_else(spark):
    # made-up messages: more digits than number types hold, repeated names, nested fields, escapes, and faults that no repair mends
    good = {"timestamp": '"2026-03-01T00:00:00Z"', "status": '"placed"', "product_id": '"p"', "category": r'"a\"b\né"',
            "warehouse_id": '"w"', "order_total": '" 12.50\\n"', "quantity": '"3"'}
    changes = [{"extra": "1234567890123456789012345678901234567890123", "inner": '{"quantity": "3"}', "none": "null"},
               {"quantity": '"3.0"'}, {"quantity": '"03"'}, {"order_total": '"1e40"'}, {"status": "null"}, {"unit_price": '"x"'}]
    texts = ["{" + ", ".join(f'"{k}": {v}' for k, v in (good | change).items()) + "}" for change in changes]
    texts.append(texts[-1].replace('"quantity": "3"', '"quantity": "no", "quantity": "3"'))
    log = spark.createDataFrame([(None, text.encode(), eventlog.ORDERS_TOPIC, 0, n, None) for n, text in enumerate(texts)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    found = {r["offset"]: r for r in repair.repaired_letters(log).collect()}
    assert {n for n, r in found.items() if r["recovered"]} == {0, 5, 6}
    assert all(found[n]["repaired"] == "order_total,quantity" for n in (0, 5, 6))
    message = json.loads(bytes(found[0]["value"]))
    assert message == json.loads(texts[0]) | {"order_total": 12.5, "quantity": 3}
    again = log.limit(0).union(spark.createDataFrame([(None, bytes(found[0]["value"]), eventlog.ORDERS_TOPIC, 0, 0, None)], log.schema))
    assert repair.repaired_letters(again).count() == 0
