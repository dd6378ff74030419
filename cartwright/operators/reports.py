"""Dashboard figures and warehouse report queries.

These read the per-window summaries or the warehouse facts, which hold one
row per window or alert, so every query here works on data that is orders of
magnitude smaller than the event tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.windows import (DEFAULT_WINDOW, width_interval, width_seconds, window_end,
                                          window_start)
from cartwright.operators.events import distinct_events
from cartwright.operators.ordering import global_rank, top_k
from cartwright.operators.summaries import NONE, analytics_summary
from cartwright.schemas import MONEY


def dashboard_kpis(analytics: DataFrame, inventory: DataFrame, alerts: DataFrame,
                   width: str = DEFAULT_WINDOW) -> DataFrame:
    """One row of headline figures.

    ``avg_fulfillment_rate`` is the plain mean over a gap-free run of windows
    from the first to the last window with an order event, idle windows
    counting 0: the sum of the windows' rates divided by the run's length, so
    no spine of idle windows has to be built."""
    seconds = width_seconds(width)
    typed_null = {"m": MONEY.simpleString(), "ts": "timestamp", "d": "double", "l": "bigint"}

    def part(df: DataFrame, **cols: Column) -> DataFrame:
        spec = {"behavior_events": "l", "total_revenue": "m", "order_events": "l", "rate": "d",
                "window_start": "ts", "alert": "l", "high": "l"}
        return df.select(*[cols.get(n, F.lit(None)).cast(typed_null[t]).alias(n)
                           for n, t in spec.items()])

    # The three sources are unioned and reduced by one global aggregate.
    rows = part(analytics, behavior_events=F.col("behavior_events"),
                total_revenue=F.col("total_revenue"), order_events=F.col("order_events")) \
        .unionByName(part(inventory, rate=F.col("fulfillment_rate"), window_start=F.col("window_start"))) \
        .unionByName(part(alerts, alert=F.lit(1), high=(F.col("severity") == "HIGH").cast("int")))
    windows = (F.unix_seconds(F.max("window_start")) - F.unix_seconds(F.min("window_start"))) / seconds + 1
    return rows.agg(
        F.coalesce(F.sum("behavior_events"), F.lit(0)).cast("bigint").alias("behavior_events"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("order_events"), F.lit(0)).cast("bigint").alias("order_events"),
        F.coalesce(F.sum("alert"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("bigint").alias("high_alerts"),
        (F.sum("rate") / windows).cast("double").alias("avg_fulfillment_rate"))


SHARE_STATUSES = ("placed", "delivered", "cancelled")


def order_status_share(orders: DataFrame) -> DataFrame:
    """Placed, delivered and cancelled order events and their share of the
    three together (NULL share when all are 0)."""
    counts = distinct_events(orders.where(F.col("status").isin(*SHARE_STATUSES)), "status").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in SHARE_STATUSES])
    total = reduce(lambda x, y: x + y, [F.col(s) for s in SHARE_STATUSES])
    entries = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("orders"),
                                 F.try_divide(F.col(s) * 100.0, total).alias("share"))
                        for s in SHARE_STATUSES])
    return counts.select(F.inline(entries))


def window_spine(times: DataFrame, width: str) -> DataFrame:
    """Every window from the first to the last of ``times`` (timestamp); only these two reach the driver."""
    start, seconds = F.unix_seconds(window_start("timestamp", width)), width_seconds(width)
    first, last = times.agg(F.min(start), F.max(start)).first()
    spine = times.sparkSession.range(0 if first is None else first, 0 if last is None else last + seconds, seconds)
    return spine.select(F.timestamp_seconds("id").alias("window_start"))


def fill_empty_windows(summary: DataFrame, spine: DataFrame) -> DataFrame:
    """A summary row for every window of ``spine`` (window_start): idle ones hold zeros and ``none``."""
    filled = spine.join(summary, "window_start", "left")
    defaults = {"top_action": F.lit(NONE), "top_product": F.lit(NONE), "top_category": F.lit(NONE),
                "avg_order_value": F.lit(0).cast(MONEY), "total_revenue": F.lit(0).cast(MONEY)}
    out = []
    for c in summary.columns:
        if c == "window_start":
            out.append(F.col(c))
        else:
            out.append(F.coalesce(F.col(c), defaults.get(c, F.lit(0).cast("bigint"))).alias(c))
    return filled.select(*out)


def open_window(behavior: DataFrame, orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Start of the window holding the latest behaviour or order event."""
    latest = (behavior.select("timestamp").unionByName(orders.select("timestamp"))
              .agg(F.max("timestamp").alias("latest")))
    return latest.select(window_start("latest", width).alias("window_start"))


def metric_series(analytics: DataFrame, inventory: DataFrame) -> DataFrame:
    """Chart data as one long series ``(window_start, metric, value)``."""
    a = analytics.select("window_start", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("total_revenue", "avg_order_value", "behavior_events")])))
    i = inventory.select("window_start", F.lit("fulfillment_rate").alias("metric"),
                         F.col("fulfillment_rate").cast("double").alias("value"))
    return a.unionByName(i)


def leader_frequency(summary: DataFrame, leader: str, label: str, count_name: str,
                     k: int = 10) -> DataFrame:
    """How many windows each leader value led, top ``k``."""
    counts = summary.groupBy(F.col(leader).alias(label)).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.desc(count_name), F.asc(label)], k).select("rank", label, count_name)


def revenue_by_top_product(fct_analytics: DataFrame, limit: int | None = None) -> DataFrame:
    """Each window's whole revenue credited to its most-browsed product."""
    sums = fct_analytics.groupBy("top_product").agg(F.sum("total_revenue").cast(MONEY).alias("revenue"))
    order = [F.desc("revenue"), F.asc("top_product")]
    ranked = top_k(sums, order, limit) if limit else global_rank(sums, order)
    return ranked.select("rank", "top_product", "revenue")


def warehouse_fulfillment(fct_inventory: DataFrame) -> DataFrame:
    """Delivered as a percentage of placed order events per busiest warehouse."""
    sums = fct_inventory.groupBy("top_warehouse").agg(
        F.sum("orders_delivered").alias("d"), F.sum("orders_placed").alias("p"))
    return (sums.select("top_warehouse",
                        F.try_divide(F.col("d") * 100.0, F.col("p")).cast("double").alias("fulfillment_pct"))
            .orderBy(F.desc_nulls_last("fulfillment_pct"), F.asc("top_warehouse")))


def alerts_by_severity(fct_fraud: DataFrame) -> DataFrame:
    return (fct_fraud.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
            .orderBy(F.desc("alerts"), F.asc("severity")))


def top_fraud_users(fct_fraud: DataFrame, k: int = 5) -> DataFrame:
    sums = (fct_fraud.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sum("amount").cast(MONEY).alias("total_fraud")))
    return top_k(sums, [F.desc("total_fraud"), F.asc("user_id")], k).select("rank", "user_id", "total_fraud")


def top_cancelled_products(fct_inventory: DataFrame, k: int = 5) -> DataFrame:
    sums = fct_inventory.groupBy("top_product").agg(
        F.sum("orders_cancelled").cast("bigint").alias("total_cancelled"))
    return top_k(sums, [F.desc("total_cancelled"), F.asc("top_product")], k).select(
        "rank", "top_product", "total_cancelled")


def dim_users(fct_fraud: DataFrame) -> DataFrame:
    """Users with at least one alert."""
    return fct_fraud.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def dim_warehouses(fct_inventory: DataFrame) -> DataFrame:
    """Distinct busiest-warehouse values, placeholders included."""
    return fct_inventory.select("top_warehouse").distinct()


def dim_products_observed(fct_analytics: DataFrame, fct_inventory: DataFrame) -> DataFrame:
    """Distinct (leading product, leading category) pairs of both facts.
    The two leaders are chosen separately, so never join on product alone."""
    cols: list[Column] = [F.col("top_product"), F.col("top_category")]
    return fct_analytics.select(*cols).unionByName(fct_inventory.select(*cols)).distinct()


def preview_table(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``key`` (binary order), with a rank."""
    return top_k(df, [F.asc(key)], n).select("rank", *df.columns)


def late_window_corrections(behavior: DataFrame, orders: DataFrame, width: str = DEFAULT_WINDOW,
                            allowance: str = "10 minutes") -> DataFrame:
    """Windows whose summary row missed events, with what it held when written and the corrected row.

    The events carry ``arrived_at``.  A row is written ``allowance`` after its window ends."""
    written_at = window_end("timestamp", width) + width_interval(allowance)
    events = (behavior.select("timestamp", "arrived_at", F.lit(False).alias("is_order"),
                              F.lit(0).cast(MONEY).alias("order_total"))
              .unionByName(orders.select("timestamp", "arrived_at", F.lit(True).alias("is_order"), "order_total"))
              .select(window_start("timestamp", width).alias("window_start"), "is_order", "order_total",
                      (F.col("arrived_at") > written_at).alias("late")))
    missed = events.groupBy("window_start").agg(
        F.count_if("late").alias("late_events"),
        F.count_if(~F.col("late") & ~F.col("is_order")).alias("written_behavior_events"),
        F.count_if(~F.col("late") & F.col("is_order")).alias("written_order_events"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("order_total"))), F.lit(0)).cast(MONEY).alias("written_revenue"))
    return missed.where("late_events > 0").join(analytics_summary(behavior, orders, width), "window_start")
