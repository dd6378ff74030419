"""The event warehouse: exported summaries into facts, dimensions, a user
snapshot and data tests, run incrementally.

One run does what the scheduled warehouse job does:

1. load the exporter's rows (analytics and inventory summaries stamped with
   their window end, fraud alerts stamped with their time) into raw tables;
2. stage them: rename the time columns; keep the newest row of each alert;
3. merge each fact incrementally (high-water mark, then keyed upsert), writing
   only the days that change, in one atomic step;
4. rebuild the three dimensions from the facts;
5. snapshot the alerted users (history keyed on the user id);
6. run the declared data tests.

``event_warehouse`` replays a month as two scheduled runs: one at mid-month
over the events received until then, one at month end over all events.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.windows import DEFAULT_WINDOW, utc_wall_clock
from cartwright.operators import fraud, history, incremental, quality, reports, summaries
from cartwright.plans.log_reports import arrived_events
from cartwright.session import work_folder
from cartwright.sources.eventlog import BEHAVIOR_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC
from cartwright.sources.tables import read_table, read_tables
from cartwright.sources.versioned import DatedTable, VersionedTable


@dataclass(frozen=True)
class Run:
    """One scheduled run: it sees events before ``events_before`` (all when
    None) and stamps its snapshot with ``run_at``."""
    run_at: str
    events_before: str | None = None


MONTH_REPLAY = (Run("2026-03-16 00:00:00", events_before="2026-03-16 00:00:00"),
                Run("2026-03-31 00:00:00"))

FACT_KEYS = {"fct_analytics": ("event_time", "event_time"),
             "fct_fraud": ("alert_id", "alert_time"),
             "fct_inventory": ("inventory_time", "inventory_time")}


# ---------------------------------------------------------------- exports and staging

def export_rows(behavior: DataFrame, orders: DataFrame, payments: DataFrame,
                width: str = DEFAULT_WINDOW) -> dict[str, DataFrame]:
    """The exporter's rows: summaries stamped with their window end and
    alerts with their time, as UTC wall clock."""
    def stamped(summary: DataFrame) -> DataFrame:
        end = F.col("window_start") + F.expr(f"INTERVAL {width}")
        return summary.select(utc_wall_clock(end).alias("timestamp"),
                              *[c for c in summary.columns if c != "window_start"])

    alerts = fraud.fraud_alerts(payments)
    return {
        "raw_analytics": stamped(summaries.analytics_summary(behavior, orders, width)),
        "raw_inventory": stamped(summaries.inventory_summary(orders, width)),
        "raw_fraud": alerts.select(utc_wall_clock("alert_time").alias("timestamp"),
                                   *[c for c in fraud.ALERT_COLUMNS if c != "alert_time"]),
    }


def stg_analytics(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed("timestamp", "event_time")


def stg_inventory(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed("timestamp", "inventory_time")


def stg_fraud(raw: DataFrame) -> DataFrame:
    """Newest row per alert id, with the fact's column order."""
    staged = raw.withColumnRenamed("timestamp", "alert_time").select(*fraud.ALERT_COLUMNS)
    return fraud.dedup_latest_alerts(staged)


STAGING = {"fct_analytics": ("raw_analytics", stg_analytics),
           "fct_fraud": ("raw_fraud", stg_fraud),
           "fct_inventory": ("raw_inventory", stg_inventory)}


# ---------------------------------------------------------------- one run

#: The facts that each relation is made from.
FACTS_OF = {"fct_analytics": {"fct_analytics"}, "fct_fraud": {"fct_fraud"}, "fct_inventory": {"fct_inventory"},
            "dim_users": {"fct_fraud"}, "snapshot_users": {"fct_fraud"}, "dim_warehouses": {"fct_inventory"},
            "dim_products_observed": {"fct_analytics", "fct_inventory"}, "quality_report": set(STAGING)}


class EventWarehouse:
    """The warehouse's tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, width: str = DEFAULT_WINDOW):
        self.spark, self.root, self.width = spark, root.rstrip("/"), width

    def table(self, name: str) -> VersionedTable | DatedTable:
        """Facts are stored by day; all other tables are small and written whole."""
        if name in FACT_KEYS:
            return DatedTable(self.spark, f"{self.root}/{name}", FACT_KEYS[name][1])
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()

    def run(self, behavior: DataFrame, orders: DataFrame, payments: DataFrame, run: Run,
            relations: Iterable[str] = tuple(FACTS_OF), full_refresh: bool = False) -> dict:
        """Load the events into ``relations`` and what they are made from.

        ``full_refresh`` rebuilds the facts from this load instead of merging it
        into them; needed when windows were summarised anew.  The staged rows are
        registered as the views stg_analytics, stg_fraud and stg_inventory."""
        wanted = set(relations)
        if run.events_before is not None:
            cut = F.col("timestamp") < F.lit(run.events_before).cast("timestamp")
            behavior, orders, payments = behavior.where(cut), orders.where(cut), payments.where(cut)
        exports = export_rows(behavior, orders, payments, self.width)
        facts = {}
        for fact in sorted(set().union(*(FACTS_OF[name] for name in wanted))):
            raw_name, stage = STAGING[fact]
            key, mark = FACT_KEYS[fact]
            staged = stage(self.table(raw_name).replace(exports[raw_name]))
            staged.createOrReplaceTempView(fact.replace("fct_", "stg_"))
            table = self.table(fact)
            facts[fact] = table.replace(staged) if full_refresh else table.merge(
                incremental.rows_after_high_water(table.read(), staged, mark), key)
        makers = {
            "dim_users": lambda: reports.dim_users(facts["fct_fraud"]),
            "dim_warehouses": lambda: reports.dim_warehouses(facts["fct_inventory"]),
            "dim_products_observed": lambda: reports.dim_products_observed(facts["fct_analytics"],
                                                                           facts["fct_inventory"]),
        }
        if "quality_report" in wanted:
            wanted |= set(makers)
        if "snapshot_users" in wanted:
            wanted.add("dim_users")
        dims = {name: self.table(name).replace(make()) for name, make in makers.items() if name in wanted}
        if "snapshot_users" in wanted:
            snap = history.snapshot(self.read("snapshot_users"), dims["dim_users"], "user_id",
                                    ["user_id"], run.run_at)
            self.table("snapshot_users").replace(snap)
        if "quality_report" in wanted:
            self.table("quality_report").replace(self.quality_report({**facts, **dims}))
        return self.state()

    def state(self) -> dict[str, DataFrame]:
        names = ("raw_analytics", "raw_fraud", "raw_inventory", "fct_analytics", "fct_fraud",
                 "fct_inventory", "dim_users", "dim_warehouses", "dim_products_observed",
                 "snapshot_users", "quality_report")
        return {n: self.read(n) for n in names}

    @staticmethod
    def not_null_tests(rel: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
        return [("fct_analytics", "event_time", rel["fct_analytics"]),
                ("fct_fraud", "alert_id", rel["fct_fraud"]),
                ("fct_fraud", "user_id", rel["fct_fraud"]),
                ("fct_inventory", "inventory_time", rel["fct_inventory"]),
                ("dim_users", "user_id", rel["dim_users"]),
                ("dim_products_observed", "top_product", rel["dim_products_observed"]),
                ("dim_warehouses", "top_warehouse", rel["dim_warehouses"])]

    def quality_report(self, rel: dict[str, DataFrame]) -> DataFrame:
        return quality.quality_report(self.not_null_tests(rel),
                                      [("dim_users", "user_id", rel["dim_users"])])


def build_warehouse(spark: SparkSession, tables_dir: str, relations: Iterable[str] = tuple(FACTS_OF),
                    runs=MONTH_REPLAY, width: str = DEFAULT_WINDOW) -> EventWarehouse:
    """A new warehouse holding ``relations`` after the given runs."""
    warehouse = EventWarehouse(spark, work_folder(spark, "event-warehouse"), width)
    tables = [read_table(spark, tables_dir, name) for name in ("behavior_events", "order_events", "payment_events")]
    for run in runs:
        warehouse.run(*tables, run, relations)
    return warehouse


# ---------------------------------------------------------------- jobs

def _relation(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return build_warehouse(spark, tables_dir, [name]).read(name)
    job.__name__ = name
    job.__doc__ = f"The warehouse's {name} after the month's two runs."
    return job


fct_analytics = _relation("fct_analytics")
fct_fraud = _relation("fct_fraud")
fct_inventory = _relation("fct_inventory")
dim_users = _relation("dim_users")
dim_warehouses = _relation("dim_warehouses")
dim_products_observed = _relation("dim_products_observed")
snapshot_users = _relation("snapshot_users")
quality_report = _relation("quality_report")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the declared not-null tests, after the month's runs."""
    rel = build_warehouse(spark, tables_dir).state()
    return quality.not_null_failures(EventWarehouse.not_null_tests(rel))


def event_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per relation after the month's runs."""
    rel = build_warehouse(spark, tables_dir).state()
    names = ("fct_analytics", "fct_fraud", "fct_inventory", "dim_users", "dim_warehouses",
             "dim_products_observed", "snapshot_users")
    counts = [rel[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("relation"), "rows")
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rows_after_high_water(spark: SparkSession, tables_dir: str,
                          target_before: str = "2026-03-16 00:00:00",
                          width: str = DEFAULT_WINDOW) -> DataFrame:
    """Summary rows of a full load that are newer than a target built from
    events before ``target_before``."""
    behavior, orders = (read_table(spark, tables_dir, n) for n in ("behavior_events", "order_events"))
    cut = F.col("timestamp") < F.lit(target_before).cast("timestamp")
    target = summaries.analytics_summary(behavior.where(cut), orders.where(cut), width)
    load = summaries.analytics_summary(behavior, orders, width)
    return incremental.rows_after_high_water(target, load, "window_start")


def revenue_by_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_top_product(fct_analytics(spark, tables_dir))


def warehouse_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.warehouse_fulfillment(fct_inventory(spark, tables_dir))


def alerts_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alerts_by_severity(fct_fraud(spark, tables_dir))


def top_fraud_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_fraud_users(fct_fraud(spark, tables_dir))


def top_cancelled_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cancelled_products(fct_inventory(spark, tables_dir))


def export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported summary dataset: rows its latest export cycle added
    (newer than everything exported before) and rows exported in total."""
    warehouse = build_warehouse(spark, tables_dir, STAGING)
    parts = []
    for name in ("raw_analytics", "raw_inventory", "raw_fraud"):
        table = warehouse.table(name)
        versions = table.versions()
        latest = spark.read.parquet(table.path(versions[-1]))
        previous = spark.read.parquet(table.path(versions[-2])) if len(versions) > 1 else None
        added = incremental.rows_after_high_water(previous, latest, "timestamp")
        parts.append(added.agg(F.count(F.lit(1)).alias("added")).select(
            F.lit(name[4:]).alias("dataset"), F.lit(len(versions)).alias("cycles"), "added")
            .join(latest.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("dataset", F.lit(name[4:])),
                  "dataset"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which days of each fact the second of the month's runs wrote anew, and their rows before and after it."""
    first, second = MONTH_REPLAY
    warehouse = build_warehouse(spark, tables_dir, STAGING, [first])
    before = {fact: warehouse.table(fact).days() for fact in STAGING}
    warehouse.run(*read_tables(spark, tables_dir, "behavior_events", "order_events", "payment_events"), second, STAGING)
    parts = []
    for fact, old in before.items():
        old = old.select("day", F.col("load").alias("old_load"), F.col("rows").alias("rows_before"))
        both = old.join(warehouse.table(fact).days().withColumnRenamed("rows", "rows_after"), "day", "full_outer")
        parts.append(both.select(F.lit(fact).alias("fact"), "day", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                                 F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                                 (~F.col("load").eqNullSafe(F.col("old_load"))).alias("rewritten")))
    return reduce(DataFrame.unionByName, parts)


def fraud_alert_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment, the alerts it raised and the one that the fraud fact kept after the month's runs."""
    return fraud.alert_lifecycle(read_table(spark, tables_dir, "payment_events"), fct_fraud(spark, tables_dir))


def fact_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row that counts the rows of a fact before and after, the keys added and the rows changed."""
    values = [F.col(c) for c in after.columns if c != key]
    old = before.select(key, F.struct(*[F.col(c) for c in after.columns if c != key]).alias("old"))
    both = old.join(after.select(key, F.struct(*values).alias("new")), key, "full_outer")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(had).alias("rows_before"), F.count_if(has).alias("rows_after"),
                    F.count_if(has & ~had).alias("added"),
                    F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))


def event_warehouse_full_refresh(spark: SparkSession, tables_dir: str,
                                 first_run_at: str = "2026-03-16 00:00:00") -> DataFrame:
    """Rebuild the facts after two incremental runs over the log, and count per fact what late events changed.

    The first run knows only the events that had arrived by then."""
    events = arrived_events(spark, tables_dir, BEHAVIOR_TOPIC, ORDERS_TOPIC, PAYMENTS_TOPIC)
    arrived = [table.where(F.col("arrived_at") < F.lit(first_run_at).cast("timestamp")) for table in events]
    warehouse = EventWarehouse(spark, work_folder(spark, "event-warehouse"))
    warehouse.run(*arrived, Run(first_run_at), STAGING)
    before = warehouse.run(*events, MONTH_REPLAY[-1], STAGING)
    after = warehouse.run(*events, MONTH_REPLAY[-1], STAGING, full_refresh=True)
    return reduce(DataFrame.unionByName, [
        fact_changes(before[fact], after[fact], key).select(F.lit(fact).alias("fact"), "*")
        for fact, (key, _) in FACT_KEYS.items()])
