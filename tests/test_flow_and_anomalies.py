"""Order flow and visits against reference SQL; anomalies and stored summaries against exact answers."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwright.operators import anomalies, order_flow, visits
from cartwright.plans import event_reports as er
from cartwright.session import work_folder
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("name", ["orders_in_progress", "order_status_paths", "browsing_visits"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(er, name)(spark, tables_dir), tables_dir, name)


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-{text}+00:00")


def test_an_order_counts_at_every_hour_it_spans(spark):
    events = spark.createDataFrame([("a", "1", at("01 10:00"), "placed", "w"), ("b", "1", at("03 12:00"), "delivered", "v"),
                                    ("c", "2", at("03 12:00"), "placed", None), ("d", "3", at("03 13:10"), "placed", "w"),
                                    ("e", "3", at("03 13:50"), "cancelled", "w")],
                                   "event_id string, order_id string, timestamp timestamp, status string, warehouse_id string")
    found = [(row["warehouse_id"], row["hour"], row["open_orders"]) for row in
             order_flow.orders_in_progress(events).orderBy("warehouse_id", "hour").collect()]
    first = dt.datetime(2026, 3, 1, 10)
    assert found == [("unknown", dt.datetime(2026, 3, 3, hour), 1) for hour in (12, 13)] + [
        ("w", first + dt.timedelta(hours=hours), 1) for hours in range(50)]
    assert order_flow.orders_in_progress(events.limit(0)).count() == 0


def test_a_pause_of_exactly_the_idle_time_ends_no_visit(spark):
    rows = [("1", at("01 10:29"), "s"), ("2", at("01 10:59"), None), ("3", at("01 11:29:00.000001"), "s"), ("4", at("01 11:29:01"), "t")]
    events = spark.createDataFrame([(event, "u", time, session) for event, time, session in rows],
                                   "event_id string, user_id string, timestamp timestamp, session_id string")
    found = visits.browsing_visits(events).orderBy("visit_start").collect()
    assert [(row["events"], row["sessions"], row["resumed"]) for row in found] == [(2, 1, False), (2, 2, True)]


def test_hours_far_from_normal_are_found(spark, odd):
    found = {(row["window_start"], row["metric"]): (row["value"], row["normal"], row["spread"])
             for row in er.metric_anomalies(spark, odd).collect()}
    groups = defaultdict(list)
    for row in er.fill_empty_windows(spark, odd, "1 hour").collect():
        for metric in anomalies.HOURLY_METRICS:
            groups[metric, row["window_start"].hour].append((row["window_start"], float(row[metric])))
    expected = {}
    for (metric, _), values in groups.items():
        normal = statistics.median(value for _, value in values)
        spread = statistics.median(abs(value - normal) for _, value in values)
        expected.update({(start, metric): (value, normal, spread) for start, value in values if abs(value - normal) > 5 * spread})
    assert set(found) == set(expected)
    assert all(found[key] == pytest.approx(expected[key]) for key in found)


def test_an_outage_is_an_anomaly(spark):
    rows = [(dt.datetime(2026, 3, day, hour), 0 if (day, hour) == (5, 7) else 100 + day % 2, 1, 1.0) for day in range(1, 15) for hour in range(24)]
    windows = spark.createDataFrame(rows, "window_start timestamp, behavior_events long, order_events long, total_revenue double")
    row, = anomalies.metric_anomalies(windows).collect()
    assert (row["window_start"], row["metric"], row["value"]) == (dt.datetime(2026, 3, 5, 7), "behavior_events", 0.0)


def largest_gap(own, others):
    amounts = sorted({*own, *others})
    return max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in others) / len(others)) for x in amounts)


def test_a_shift_of_order_values_is_found_within_the_stated_error(spark):
    draw = random.Random(5)
    values = {day: [round(draw.lognormvariate(3 + (day == 18), 1), 2) for _ in range(300)] for day in (*range(1, 12), 15, 18, 19)}
    rows = [(f"{day}-{n}", at(f"{day:02} 12:00"), "placed", value) for day, own in values.items() for n, value in enumerate(own)]
    orders = spark.createDataFrame([*rows, rows[0], ("x", at("20 12:00"), "packed", 1.0)],
                                   "event_id string, timestamp timestamp, status string, order_total double")
    path = f"{work_folder(spark, 'test-values')}/days"
    anomalies.store_daily_values(orders, path)
    found = {row["day"].day: row for row in anomalies.order_value_drift(spark, path).collect()}
    assert set(found) == set(values) - {1}
    for day, row in found.items():
        others = [value for before in range(day - 14, day) for value in values.get(before, [])]
        assert (row["orders"], row["baseline_orders"]) == (len(values[day]), len(others))
        assert abs(row["distance"] - largest_gap(values[day], others)) <= 0.03
    assert found[18]["drifted"] and not found[11]["drifted"]


def test_audiences_of_any_span_come_from_stored_summaries(spark, sf001):
    path = f"{work_folder(spark, 'test-audiences')}/days"
    anomalies.store_daily_audiences(spark.read.parquet(f"{sf001}/behavior_events.parquet"), path)
    for first, last in ((None, None), ("2026-03-05", "2026-03-08")):
        users = defaultdict(set)
        for category, user in duck(sf001).execute(
                "SELECT DISTINCT category, user_id FROM behavior_events WHERE category IS NOT NULL AND user_id IS NOT NULL AND "
                "(\"timestamp\" AT TIME ZONE 'UTC')::DATE BETWEEN coalesce(?::DATE, '2000-01-01') AND coalesce(?::DATE, '2100-01-01')",
                [first, last]).fetchall():
            users[category].add(user)
        found = anomalies.category_audiences(spark, path, first, last).collect()
        assert len(found) == len(users) * (len(users) - 1) // 2
        for row in found:
            own, others = users[row["category"]], users[row["other_category"]]
            assert row["category"] < row["other_category"]
            assert abs(row["users"] - len(own)) <= 0.05 * len(own) and abs(row["other_users"] - len(others)) <= 0.05 * len(others)
            assert abs(row["shared"] - len(own & others)) <= 0.05 * len(own | others)
