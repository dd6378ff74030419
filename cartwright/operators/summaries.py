"""Per-window traffic, revenue and inventory summaries.

Every summary follows one plan.  Events are de-duplicated by ``event_id``,
exploded into long ``(window_start, dimension, key, weight)`` rows and
aggregated once by ``(window_start, dimension, key)``: Spark runs a partial
aggregation before the shuffle, so a hot user, product or warehouse costs one
partial row per task instead of a skewed partition.  A second, small
aggregation per window then picks leaders with ``min_by`` over the ordering
``(-measure, first_seen, key)``: most events (or units) first, then the value
seen earliest in the window, then the smallest value.  Windows are tumbling,
epoch-aligned and half-open; the width is a parameter.

Behaviour and order events of one summary are unioned before the first
aggregation, so a summary needs no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import money_mean, percent_1dp
from cartwright.functions.windows import DEFAULT_WINDOW, window_start
from cartwright.operators.events import (BEHAVIOR_FIELDS, INVENTORY_ORDER_FIELDS, distinct_events,
                                         lenient_behavior, lenient_orders_for_analytics,
                                         lenient_orders_for_inventory, with_fields)
from cartwright.schemas import MONEY

NONE = "none"


# ---------------------------------------------------------------- building blocks

def window_long(events: DataFrame, width: str, dims: list[tuple[str, Column]],
                weight: Column | None = None, weight_type: str = "bigint") -> DataFrame:
    """One row per event and dimension: ``window_start, timestamp, dimension,
    key, weight``."""
    entries = F.array(*[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("key"))
                        for name, value in dims])
    w = (weight if weight is not None else F.lit(None)).cast(weight_type)
    return events.select(window_start("timestamp", width).alias("window_start"),
                         F.col("timestamp"), w.alias("weight"), F.inline(entries))


def keyed_counts(long_rows: DataFrame) -> DataFrame:
    """Events, summed weight and first event time per window, dimension and key."""
    return (long_rows.groupBy("window_start", "dimension", "key")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("weight").alias("units"),
                 F.min("timestamp").alias("first_seen")))


def leader_order(measure: str) -> Column:
    """Sort key of a leader: larger measure, earlier first event, smaller value."""
    return F.struct((-F.col(measure)).alias("m"), F.col("first_seen"), F.col("key"))


def leader_of(dimension: str, measure: str = "events") -> Column:
    """The leading key of one dimension inside a per-window aggregation."""
    is_dim = F.col("dimension") == dimension
    return F.min_by(F.when(is_dim, F.col("key")), F.when(is_dim, leader_order(measure)))


def dim_sum(dimension: str, measure: str, key: str | None = None) -> Column:
    cond = F.col("dimension") == dimension
    if key is not None:
        cond = cond & (F.col("key") == key)
    return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0))


def ranked(keyed: DataFrame, measure: str, partition=("window_start", "dimension"),
           rank_name: str = "rank") -> DataFrame:
    """Rank keys within each partition by the leader ordering, from 1."""
    w = Window.partitionBy(*partition).orderBy(F.desc(measure), F.asc("first_seen"), F.asc("key"))
    return keyed.withColumn(rank_name, F.row_number().over(w))


def _behavior_dims(*names: str) -> list[tuple[str, Column]]:
    source = {"action": "action", "product": "product_id", "category": "category",
              "device": "device", "country": "country"}
    return [(n, F.col(source[n])) for n in names]


def strict_behavior(behavior: DataFrame, *columns: str) -> DataFrame:
    return distinct_events(with_fields(behavior, BEHAVIOR_FIELDS), "timestamp", *(columns or BEHAVIOR_FIELDS))


def strict_inventory_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return distinct_events(with_fields(orders, INVENTORY_ORDER_FIELDS), "timestamp", *columns)


# ---------------------------------------------------------------- breakdowns

def behavior_breakdown(behavior: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Behaviour events per window: in total (``all``) and per action,
    product, category, device and country."""
    dims = [("all", F.lit("all"))] + _behavior_dims("action", "product", "category", "device", "country")
    counts = keyed_counts(window_long(strict_behavior(behavior), width, dims))
    return counts.select("window_start", "dimension", "key", "events")


def order_status_breakdown(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Order events per window and exact status."""
    ev = distinct_events(orders.where(F.col("status").isNotNull()), "timestamp", "status")
    return (ev.groupBy(window_start("timestamp", width).alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("events")))


def payment_status_breakdown(payments: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Payment events per window and exact status."""
    ev = distinct_events(payments.where(F.col("status").isNotNull()), "timestamp", "status")
    return (ev.groupBy(window_start("timestamp", width).alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("payments")))


def order_revenue(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Order events, revenue and mean order value per window.

    Every status counts, cancelled included, so an order counts once per
    status change (the exporter's definition of revenue)."""
    ev = distinct_events(orders.where(F.col("status").isNotNull() & F.col("order_total").isNotNull()),
                         "timestamp", "order_total")
    agg = (ev.groupBy(window_start("timestamp", width).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("order_events"), F.sum("order_total").alias("total")))
    return agg.select("window_start", "order_events",
                      F.col("total").cast(MONEY).alias("total_revenue"),
                      money_mean(F.col("total"), F.col("order_events")).alias("avg_order_value"))


def stock_movement(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Units ordered (placed), delivered and cancelled per window."""
    ev = strict_inventory_orders(orders, "status", "quantity")

    def units(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("quantity")).otherwise(0)),
                          F.lit(0)).cast("bigint")

    return (ev.groupBy(window_start("timestamp", width).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("order_events"),
                 units("placed").alias("units_ordered"),
                 units("delivered").alias("units_delivered"),
                 units("cancelled").alias("units_cancelled")))


def fulfillment_rate(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """100 x delivered / ordered units per window, one decimal, uncapped; 0
    when nothing was ordered."""
    moves = stock_movement(orders, width)
    return moves.select("window_start",
                        percent_1dp(F.col("units_delivered"), F.col("units_ordered"))
                        .alias("fulfillment_rate"))


def product_category_movement(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Order events and units per window for each product and category."""
    dims = [("product", F.col("product_id")), ("category", F.col("category"))]
    long_rows = window_long(strict_inventory_orders(orders, "product_id", "category", "quantity"), width, dims,
                            F.col("quantity"))
    return (keyed_counts(long_rows)
            .select("window_start", "dimension", "key", "events", F.col("units").cast("bigint")))


def warehouse_activity(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Order events per window and warehouse, all statuses."""
    ev = strict_inventory_orders(orders, "warehouse_id")
    return (ev.groupBy(window_start("timestamp", width).alias("window_start"), "warehouse_id")
            .agg(F.count(F.lit(1)).alias("events")))


# ---------------------------------------------------------------- exporter rows

def analytics_summary(behavior: DataFrame, orders: DataFrame,
                      width: str = DEFAULT_WINDOW) -> DataFrame:
    """The analytics exporter's row per window with any behaviour or order
    event (lenient defaults; nothing is rejected)."""
    browsed = distinct_events(lenient_behavior(behavior), "timestamp", "action", "product_id", "category")
    b = window_long(browsed, width, _behavior_dims("action", "product", "category"), weight_type=MONEY.simpleString())
    o = window_long(distinct_events(lenient_orders_for_analytics(orders)), width,
                    [("status", F.col("status"))], F.col("order_total"), MONEY.simpleString())
    counts = keyed_counts(b.unionByName(o))
    per_window = counts.groupBy("window_start").agg(
        dim_sum("action", "events").cast("bigint").alias("behavior_events"),
        F.coalesce(leader_of("action"), F.lit(NONE)).alias("top_action"),
        F.coalesce(leader_of("product"), F.lit(NONE)).alias("top_product"),
        F.coalesce(leader_of("category"), F.lit(NONE)).alias("top_category"),
        dim_sum("status", "events").cast("bigint").alias("order_events"),
        dim_sum("status", "units").alias("revenue"),
        dim_sum("status", "events", "placed").cast("bigint").alias("orders_placed"),
        dim_sum("status", "events", "delivered").cast("bigint").alias("orders_delivered"),
        dim_sum("status", "events", "cancelled").cast("bigint").alias("orders_cancelled"),
    )
    return per_window.select(
        "window_start", "behavior_events", "top_action", "top_product", "top_category",
        "order_events",
        money_mean(F.col("revenue"), F.col("order_events")).alias("avg_order_value"),
        F.col("revenue").cast(MONEY).alias("total_revenue"),
        "orders_placed", "orders_delivered", "orders_cancelled")


def inventory_summary(orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """The inventory exporter's row per window with any order event: units,
    fulfilment rate, busiest warehouse (by events), leading product and
    category (by units) and status counts (lenient defaults)."""
    dims = [("warehouse", F.col("warehouse_id")), ("product", F.col("product_id")),
            ("category", F.col("category")), ("status", F.col("status"))]
    long_rows = window_long(distinct_events(lenient_orders_for_inventory(orders)), width, dims,
                            F.col("quantity"))
    per_window = keyed_counts(long_rows).groupBy("window_start").agg(
        dim_sum("warehouse", "events").cast("bigint").alias("order_events"),
        dim_sum("status", "units", "placed").cast("bigint").alias("units_ordered"),
        dim_sum("status", "units", "delivered").cast("bigint").alias("units_delivered"),
        dim_sum("status", "units", "cancelled").cast("bigint").alias("units_cancelled"),
        F.coalesce(leader_of("warehouse", "events"), F.lit(NONE)).alias("top_warehouse"),
        F.coalesce(leader_of("product", "units"), F.lit(NONE)).alias("top_product"),
        F.coalesce(leader_of("category", "units"), F.lit(NONE)).alias("top_category"),
        dim_sum("status", "events", "placed").cast("bigint").alias("orders_placed"),
        dim_sum("status", "events", "delivered").cast("bigint").alias("orders_delivered"),
        dim_sum("status", "events", "cancelled").cast("bigint").alias("orders_cancelled"),
    )
    return per_window.select(
        "window_start", "order_events", "units_ordered", "units_delivered", "units_cancelled",
        percent_1dp(F.col("units_delivered"), F.col("units_ordered")).alias("fulfillment_rate"),
        "top_warehouse", "top_product", "top_category",
        "orders_placed", "orders_delivered", "orders_cancelled")


# ---------------------------------------------------------------- rankings

def top_behavior_keys(behavior: DataFrame, width: str = DEFAULT_WINDOW,
                      limits: dict[str, int] | None = None) -> DataFrame:
    """Per window: the top products, categories and countries by events."""
    limits = limits or {"product": 5, "category": 3, "country": 3}
    counts = keyed_counts(window_long(strict_behavior(behavior, "product_id", "category", "country"), width,
                                      _behavior_dims(*limits)))
    return _top_k(counts, "events", limits)


def top_inventory_keys(orders: DataFrame, width: str = DEFAULT_WINDOW,
                       limits: dict[str, int] | None = None) -> DataFrame:
    """Per window: the top products and categories by units ordered."""
    limits = limits or {"product": 5, "category": 3}
    source = {"product": "product_id", "category": "category"}
    dims = [(n, F.col(source[n])) for n in limits]
    counts = keyed_counts(window_long(strict_inventory_orders(orders, *source.values(), "quantity"), width, dims,
                                      F.col("quantity")))
    return _top_k(counts, "units", limits)


def _top_k(counts: DataFrame, measure: str, limits: dict[str, int]) -> DataFrame:
    limit = F.lit(None).cast("int")
    for name, k in limits.items():
        limit = F.when(F.col("dimension") == name, F.lit(k)).otherwise(limit)
    out = ranked(counts, measure).where(F.col("rank") <= max(limits.values()))
    return out.where(F.col("rank") <= limit).select(
        "window_start", "dimension", F.col("rank").cast("int"), "key",
        F.col(measure).cast("bigint").alias(measure))


def ranked_breakdowns(behavior: DataFrame, orders: DataFrame, payments: DataFrame,
                      width: str = DEFAULT_WINDOW) -> DataFrame:
    """Full descending rankings per window of actions, devices, order
    statuses, payment statuses and warehouses."""
    all_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in INVENTORY_ORDER_FIELDS])
    parts = [
        window_long(strict_behavior(behavior, "action", "device"), width,
                    [("action", F.col("action")), ("device", F.col("device"))]),
        # both breakdowns of an order event come from one pass over the distinct events
        window_long(distinct_events(orders, "timestamp", *INVENTORY_ORDER_FIELDS), width,
                    [("order_status", F.col("status")), ("warehouse", F.when(all_present, F.col("warehouse_id")))])
        .where(F.col("key").isNotNull()),
        window_long(distinct_events(payments.where(F.col("status").isNotNull()), "timestamp", "status"), width,
                    [("payment_status", F.col("status"))]),
    ]
    counts = keyed_counts(reduce(DataFrame.unionByName, parts))
    return ranked(counts, "events").select(
        "window_start", F.col("dimension").alias("breakdown"), F.col("rank").cast("int"), "key",
        F.col("events").alias("n"))


LEADER_DIMENSIONS = ("action", "product", "category", "device", "country", "status", "warehouse")


def window_leaders(behavior: DataFrame, orders: DataFrame, width: str = DEFAULT_WINDOW) -> DataFrame:
    """Per window and dimension, the leading value and its event count;
    ``none`` and 0 for a dimension without events in that window."""
    b = window_long(strict_behavior(behavior), width,
                    _behavior_dims("action", "product", "category", "device", "country"))
    o = window_long(strict_inventory_orders(orders, "status", "warehouse_id"), width,
                    [("status", F.col("status")), ("warehouse", F.col("warehouse_id"))])
    counts = keyed_counts(b.unionByName(o))
    is_dim = {d: F.col("dimension") == d for d in LEADER_DIMENSIONS}
    per_window = counts.groupBy("window_start").agg(*[
        F.struct(leader_of(d).alias("leader"),
                 F.max(F.when(is_dim[d], F.col("events"))).alias("n")).alias(d)
        for d in LEADER_DIMENSIONS])
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"),
                                 F.coalesce(F.col(d)["leader"], F.lit(NONE)).alias("leader"),
                                 F.coalesce(F.col(d)["n"], F.lit(0)).cast("bigint").alias("n"))
                        for d in LEADER_DIMENSIONS])
    return per_window.select("window_start", F.inline(entries))
