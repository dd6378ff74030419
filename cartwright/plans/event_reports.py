"""Jobs over the landed event tables: window summaries, rankings, fraud
alerts and dashboard figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.windows import DEFAULT_WINDOW
from cartwright.operators import events as ev
from cartwright.operators import activity, anomalies, fraud, journeys, order_flow, reports, visits
from cartwright.operators import summaries as s
from cartwright.session import work_folder
from cartwright.sources.eventstore import EventStore
from cartwright.sources.tables import EVENT_TABLES, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def behavior_breakdown(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.behavior_breakdown(_t(spark, tables_dir, "behavior_events"), window)


def order_status_breakdown(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.order_status_breakdown(_t(spark, tables_dir, "order_events"), window)


def order_revenue(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.order_revenue(_t(spark, tables_dir, "order_events"), window)


def stock_movement(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.stock_movement(_t(spark, tables_dir, "order_events"), window)


def fulfillment_rate(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.fulfillment_rate(_t(spark, tables_dir, "order_events"), window)


def product_category_movement(spark: SparkSession, tables_dir: str,
                              window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.product_category_movement(_t(spark, tables_dir, "order_events"), window)


def warehouse_activity(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.warehouse_activity(_t(spark, tables_dir, "order_events"), window)


def payment_status_breakdown(spark: SparkSession, tables_dir: str,
                             window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.payment_status_breakdown(_t(spark, tables_dir, "payment_events"), window)


def analytics_summary(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.analytics_summary(_t(spark, tables_dir, "behavior_events"),
                               _t(spark, tables_dir, "order_events"), window)


def inventory_summary(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.inventory_summary(_t(spark, tables_dir, "order_events"), window)


def top_behavior_keys(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.top_behavior_keys(_t(spark, tables_dir, "behavior_events"), window)


def top_inventory_keys(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.top_inventory_keys(_t(spark, tables_dir, "order_events"), window)


def ranked_breakdowns(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.ranked_breakdowns(_t(spark, tables_dir, "behavior_events"),
                               _t(spark, tables_dir, "order_events"),
                               _t(spark, tables_dir, "payment_events"), window)


def window_leaders(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return s.window_leaders(_t(spark, tables_dir, "behavior_events"),
                            _t(spark, tables_dir, "order_events"), window)


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.validate_events(_t(spark, tables_dir, "behavior_events"),
                              _t(spark, tables_dir, "order_events"),
                              _t(spark, tables_dir, "payment_events"))


def fill_event_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.fill_event_defaults(_t(spark, tables_dir, "order_events"))


# ---------------------------------------------------------------- fraud

def _alerts(spark: SparkSession, tables_dir: str, failed_payment_rule: bool = False) -> DataFrame:
    return fraud.fraud_alerts(_t(spark, tables_dir, "payment_events"),
                              failed_payment_rule=failed_payment_rule)


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _alerts(spark, tables_dir)


def failed_payment_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two main rules plus the opt-in LOW rule for failed payments."""
    return _alerts(spark, tables_dir, failed_payment_rule=True)


def dedup_latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.dedup_latest_alerts(_alerts(spark, tables_dir))


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.alert_feed(_alerts(spark, tables_dir))


def recent_alerts(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return fraud.recent_alerts(_alerts(spark, tables_dir), window)


def fraud_window_summary(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    payments = _t(spark, tables_dir, "payment_events")
    return fraud.fraud_window_summary(payments, _t(spark, tables_dir, "order_events"),
                                      fraud.fraud_alerts(payments), window)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert ids repeated among the raw alert rows."""
    return fraud.check_unique(_alerts(spark, tables_dir), "alert_id")


# ---------------------------------------------------------------- dashboard

def dashboard_kpis(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    behavior, orders, payments = (_t(spark, tables_dir, n) for n in
                                  ("behavior_events", "order_events", "payment_events"))
    return reports.dashboard_kpis(s.analytics_summary(behavior, orders, window),
                                  s.inventory_summary(orders, window),
                                  fraud.fraud_alerts(payments), window)


def order_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_status_share(_t(spark, tables_dir, "order_events"))


def fill_empty_windows(spark: SparkSession, tables_dir: str, window: str = "10 minutes") -> DataFrame:
    """The analytics summary with idle windows filled, at 10-minute windows."""
    behavior, orders = _t(spark, tables_dir, "behavior_events"), _t(spark, tables_dir, "order_events")
    times = behavior.select("timestamp").unionByName(orders.select("timestamp"))
    return reports.fill_empty_windows(s.analytics_summary(behavior, orders, window), reports.window_spine(times, window))


def current_window_snapshot(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """The analytics row of the still-open window (the one holding the
    latest event).  The window start is collected as a single value and
    becomes a literal filter, so only that window's rows are summarised."""
    behavior, orders = _t(spark, tables_dir, "behavior_events"), _t(spark, tables_dir, "order_events")
    start = reports.open_window(behavior, orders, window).select(F.col("window_start").cast("string")).first()[0]
    if start is None:
        return s.analytics_summary(behavior.limit(0), orders.limit(0), window)
    lo = F.lit(start).cast("timestamp")
    hi = lo + F.expr(f"INTERVAL {window}")
    in_window = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    return s.analytics_summary(behavior.where(in_window), orders.where(in_window), window)


def metric_series(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    orders = _t(spark, tables_dir, "order_events")
    return reports.metric_series(s.analytics_summary(_t(spark, tables_dir, "behavior_events"), orders, window),
                                 s.inventory_summary(orders, window))


def most_often_top_product(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    return reports.leader_frequency(analytics_summary(spark, tables_dir, window), "top_product",
                                    "product", "windows_as_top")


def most_often_busiest_warehouse(spark: SparkSession, tables_dir: str,
                                 window: str = DEFAULT_WINDOW) -> DataFrame:
    return reports.leader_frequency(inventory_summary(spark, tables_dir, window), "top_warehouse",
                                    "warehouse", "times_busiest")


def preview_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the category translation lookup."""
    return reports.preview_table(_t(spark, tables_dir, "raw_category_translation"),
                                 "product_category_name", 20)


# ---------------------------------------------------------------- activity

def order_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.order_current_status(_t(spark, tables_dir, "order_events"))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_funnel(_t(spark, tables_dir, "behavior_events"))


def repeated_failure_alerts(spark: SparkSession, tables_dir: str, within: str = "30 minutes",
                            threshold: int = 2) -> DataFrame:
    return activity.repeated_failure_alerts(_t(spark, tables_dir, "payment_events"), within, threshold)


def hourly_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_category_revenue(_t(spark, tables_dir, "order_events"))


def daily_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_user_activity(_t(spark, tables_dir, "behavior_events"))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_distinct_users(_t(spark, tables_dir, "behavior_events"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_order_value_quantiles(_t(spark, tables_dir, "order_events"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_top_products(_t(spark, tables_dir, "behavior_events"))


def user_payment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_payment_profile(_t(spark, tables_dir, "payment_events"))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.orphan_payments(_t(spark, tables_dir, "payment_events"),
                                    _t(spark, tables_dir, "order_events"))


def dedup_replayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each behaviour event once: write the de-duplicated events as a
    table and return it read back."""
    path = f"{work_folder(spark, 'behavior-events')}/behavior_events"
    ev.distinct_events(_t(spark, tables_dir, "behavior_events")).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- order flow, visits, anomalies

def orders_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_flow.orders_in_progress(_t(spark, tables_dir, "order_events"))


def order_status_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_flow.order_status_paths(_t(spark, tables_dir, "order_events"))


def browsing_visits(spark: SparkSession, tables_dir: str, idle: str = "30 minutes") -> DataFrame:
    return visits.browsing_visits(_t(spark, tables_dir, "behavior_events"), idle)


def metric_anomalies(spark: SparkSession, tables_dir: str, times: float = 5.0) -> DataFrame:
    """Hours whose traffic, orders or revenue are far from normal for that hour of the day."""
    return anomalies.metric_anomalies(fill_empty_windows(spark, tables_dir, "1 hour"), times)


def order_value_drift(spark: SparkSession, tables_dir: str, baseline_days: int = 14) -> DataFrame:
    """Days whose order values differ from the weeks before; daily summaries are stored first."""
    path = f"{work_folder(spark, 'order-values')}/days"
    anomalies.store_daily_values(_t(spark, tables_dir, "order_events"), path)
    return anomalies.order_value_drift(spark, path, baseline_days)


def category_audiences(spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Users shared by pairs of categories from ``first`` to ``last`` day; daily summaries are stored first."""
    path = f"{work_folder(spark, 'audiences')}/days"
    anomalies.store_daily_audiences(_t(spark, tables_dir, "behavior_events"), path)
    return anomalies.category_audiences(spark, path, first, last)


# ---------------------------------------------------------------- customer journeys

def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.conversion_funnel(_t(spark, tables_dir, "behavior_events"), _t(spark, tables_dir, "order_events"))


def order_stage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.order_stage_times(_t(spark, tables_dir, "order_events"))


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.products_viewed_together(_t(spark, tables_dir, "behavior_events"))


def revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.revenue_attribution(_t(spark, tables_dir, "order_events"),
                                        _t(spark, tables_dir, "behavior_events"))


# ---------------------------------------------------------------- event store

def stored_events(spark: SparkSession, tables_dir: str, buckets: int = 64) -> EventStore:
    """The event tables landed in buckets, on which summaries remove replays without a shuffle."""
    folder = work_folder(spark, "event-store")
    store = EventStore(spark, folder, f"events_{folder[-12:]}", buckets)
    for name in EVENT_TABLES:
        store.land(name, _t(spark, tables_dir, name))
    return store


def event_store_layout(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Rows and replays in each bucket of the landed event tables, to see whether the buckets are even."""
    store = stored_events(spark, tables_dir, buckets)
    return reduce(DataFrame.unionByName, [store.layout(name).select(F.lit(name).alias("table"), "*") for name in EVENT_TABLES])
