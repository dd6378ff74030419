"""Incremental loads in any time zone and after a crash; checks that can fail."""

import os
import time

import pytest
from pyspark.sql import functions as F

from cartwright.operators import incremental, quality
from cartwright.plans import event_warehouse as ew
from cartwright.session import work_folder
from cartwright.sources.versioned import DatedTable, VersionedTable
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_high_water_mark_ignores_the_zone_of_the_driver(spark, monkeypatch, zone):
    rows = spark.sql("SELECT explode(sequence(timestamp_ntz'2026-03-08 00:00:00', timestamp_ntz'2026-03-08 12:00:00',"
                     " interval 1 hour)) AS at")
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        newer = incremental.rows_after_high_water(rows.where("hour(at) <= 7"), rows, "at")
        assert newer.selectExpr("min(hour(at))", "count(*)").first()[:] == (8, 5)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_table_can_be_replaced_after_an_unfinished_write(spark):
    table = VersionedTable(spark, f"{work_folder(spark, 'test-versions')}/table")
    table.replace(spark.range(2))
    half_written = table.path(2)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half_written)
    assert table.read().count() == 2
    assert table.replace(spark.range(3)).count() == 3
    assert table.versions() == [1, 3]


def dated_rows(spark, *rows):
    return spark.createDataFrame(rows, "id string, at string, value int").withColumn("at", F.col("at").cast("timestamp_ntz"))


def test_a_load_writes_only_the_days_that_it_changes(spark):
    table = DatedTable(spark, f"{work_folder(spark, 'test-dated')}/fact", "at")
    assert table.read() is None
    assert table.merge(dated_rows(spark, ("x", "2026-03-01", 0)).limit(0), "id").count() == 0
    table.merge(dated_rows(spark, ("a", "2026-03-01 10:00:00", 1), ("b", "2026-03-02 10:00:00", 1), ("c", "2026-03-03 10:00:00", 1),
                           ("d", "2026-03-03 11:00:00", 1)), "id")
    first = table.loads.current_version()
    load = dated_rows(spark, ("b", "2026-03-04 10:00:00", 2), ("d", "2026-03-04 11:00:00", 2), ("e", "2026-03-04 12:00:00", None))
    found = sorted((row["id"], row["at"].day, row["value"]) for row in table.merge(load, "id").collect())
    assert found == [("a", 1, 1), ("b", 4, 2), ("c", 3, 1), ("d", 4, 2), ("e", 4, None)]
    days = {row["day"].day: (row["load"] - first, row["rows"]) for row in table.days().collect()}
    assert days == {1: (0, 1), 3: (1, 1), 4: (1, 3)}  # the second day lost its only row
    version = table.manifest.current_version()
    assert table.merge(load.limit(0), "id").count() == 5 and table.manifest.current_version() == version


def test_a_load_cut_off_by_a_crash_shows_nothing(spark, monkeypatch):
    table = DatedTable(spark, f"{work_folder(spark, 'test-dated-crash')}/fact", "at")
    table.merge(dated_rows(spark, ("a", "2026-03-01", 1)), "id")
    load = dated_rows(spark, ("a", "2026-03-02", 2), ("b", "2026-03-02", 2))

    def crash(_):
        raise RuntimeError("lost before the manifest was written")

    with monkeypatch.context() as patch:
        patch.setattr(table.manifest, "replace", crash)
        with pytest.raises(RuntimeError):
            table.merge(load, "id")
    assert [row["value"] for row in table.read().collect()] == [1]
    assert table.merge(load, "id").count() == 2


def test_partitions_of_facts_tell_what_the_second_run_changed(spark, odd):
    found = ew.fact_partitions(spark, odd).collect()
    tables = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("behavior_events", "order_events", "payment_events")]
    warehouse = ew.EventWarehouse(spark, work_folder(spark, "test-partitions"))
    states = [{fact: warehouse.run(*tables, run, ew.STAGING)[fact].collect() for fact in ew.STAGING} for run in ew.MONTH_REPLAY]
    expected = {}
    for fact, (_, time) in ew.FACT_KEYS.items():
        before, after = ({day: {row for row in state[fact] if row[time].date() == day} for day in {row[time].date() for row in state[fact]}}
                         for state in states)
        for day in before.keys() | after.keys():
            own, new = before.get(day, set()), after.get(day, set())
            expected[fact, day] = (len(own), len(new), own != new)
    assert {(row["fact"], row["day"]): (row["rows_before"], row["rows_after"], row["rewritten"]) for row in found} == expected
    assert {row["rewritten"] for row in found} == {True, False}


def test_a_relation_builds_only_its_own_facts_and_stages_views(spark, odd):
    warehouse = ew.build_warehouse(spark, odd, ["dim_users"])
    assert warehouse.read("fct_analytics") is None and warehouse.read("fct_fraud") is not None
    assert spark.table("stg_fraud").columns == warehouse.read("fct_fraud").columns


def test_full_refresh_replaces_rows_a_merge_would_keep(spark, odd):
    warehouse = ew.build_warehouse(spark, odd, ["fct_inventory"])
    tables = [spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
              for name in ("behavior_events", "order_events", "payment_events")]
    few = [table.where("timestamp < timestamp'2026-03-10 00:00:00'") for table in tables]
    before = warehouse.read("fct_inventory").count()
    assert warehouse.run(*few, ew.Run("2026-04-01 00:00:00"), ["fct_inventory"])["fct_inventory"].count() == before
    refreshed = warehouse.run(*few, ew.Run("2026-04-02 00:00:00"), ["fct_inventory"], full_refresh=True)
    assert refreshed["fct_inventory"].count() < before


def test_quality_report_counts_planted_faults(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "user_id string")
    found = quality.quality_report([("users", "user_id", rows)], [("users", "user_id", rows)]).collect()
    assert {row["test"]: (row["failures"], row["should_error"]) for row in found} == {
        "not_null_users_user_id": (1, True), "unique_users_user_id": (1, True)}


def test_export_audit_covers_both_cycles(spark, odd):
    audit = {row["dataset"]: row for row in ew.export_audit(spark, odd).collect()}
    assert set(audit) == {"analytics", "inventory", "fraud"}
    assert all(row["cycles"] == 2 and 0 <= row["added"] <= row["total_rows"] for row in audit.values())


def test_fraud_alert_lifecycle(spark, odd):
    assert_matches_sql(ew.fraud_alert_lifecycle(spark, odd), odd, "fraud_alert_lifecycle")


def test_full_refresh_counts_what_late_events_changed(spark, odd):
    found = {row["fact"]: row for row in ew.event_warehouse_full_refresh(spark, odd).collect()}
    assert set(found) == {"fct_analytics", "fct_fraud", "fct_inventory"}
    assert all(row["rows_after"] == row["rows_before"] + row["added"] for row in found.values())
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "key int, value string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (4, "e")], "key int, value string")
    assert ew.fact_changes(old, new, "key").first()[:] == (3, 4, 1, 1)
