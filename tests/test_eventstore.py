"""Events in buckets: the same results, without moving events."""

import re
from collections import Counter

from cartwright.operators import summaries
from cartwright.plans import event_reports
from cartwright.session import work_folder
from cartwright.sources.eventstore import EventStore
from cartwright.sources.tables import read_table, read_tables


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", df._jdf.queryExecution().executedPlan().toString())


def test_summary_of_stored_events_moves_no_events(spark, odd):
    store = event_reports.stored_events(spark, odd, buckets=5)
    stored = summaries.analytics_summary(store.read("behavior_events"), store.read("order_events"))
    plain = summaries.analytics_summary(*read_tables(spark, odd, "behavior_events", "order_events"))
    assert "event_id" in exchanges(plain)
    assert exchanges(stored) and "event_id" not in exchanges(stored)
    assert Counter(stored.collect()) == Counter(plain.collect())


def test_layout_counts_rows_and_replays(spark, odd):
    found = event_reports.event_store_layout(spark, odd, buckets=3).toPandas().groupby("table")[["rows", "replays"]].sum()
    for name in found.index:
        events = read_table(spark, odd, name)
        assert tuple(found.loc[name]) == (events.count(), events.count() - events.select("event_id").distinct().count())


def test_later_loads_and_sessions_share_the_buckets(spark):
    rows = spark.createDataFrame([(f"e{n % 40}", n % 40) for n in range(60)], "event_id string, n int")
    store = EventStore(spark, f"{work_folder(spark, 'test-store')}", "first_session", 4)
    store.land("clicks", rows)
    store.land("clicks", rows.limit(7))
    later = EventStore(spark.newSession(), store.folder, "later_session", 4)
    later.register("clicks", "event_id string, n int")
    once = later.read("clicks").distinct()
    assert "event_id" not in exchanges(once)
    assert later.read("clicks").count() == 67 and once.count() == 40
