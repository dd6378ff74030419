"""How orders move through a warehouse: how many are open, and which paths they take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOSING_STATUSES = ("delivered", "cancelled", "returned")

ALLOWED_STEPS = (("placed", "confirmed"), ("confirmed", "packed"), ("packed", "shipped"), ("shipped", "delivered"),
                 ("delivered", "returned"), ("placed", "cancelled"), ("confirmed", "cancelled"))
ARROW = " > "


def _next_full_hour(ts: Column | str) -> Column:
    """The first full hour that is no earlier than ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", ts + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 0.000001 SECOND"))


def orders_in_progress(orders: DataFrame) -> DataFrame:
    """Open orders per warehouse at every full hour.

    An order counts from its first event on, in that event's warehouse, until it is delivered,
    cancelled or returned.  Orders shrink to one opening and one closing each, and these to one
    change per warehouse and hour.  Changes add up within days and days among themselves, so the
    work for a long-lived warehouse is bounded by the calendar, not by its orders.
    """
    orders = orders.where(F.col("order_id").isNotNull())
    last = orders.agg(F.date_trunc("hour", F.max("timestamp")).cast("string")).first()[0]
    last = F.lit(last).cast("timestamp")
    closing = F.when(F.col("status").isin(*CLOSING_STATUSES), F.col("timestamp"))
    spans = orders.groupBy("order_id").agg(
        F.min(F.struct("timestamp", "event_id", F.coalesce("warehouse_id", F.lit("unknown")).alias("warehouse_id"))).alias("first"),
        F.min(closing).alias("closed_at"))
    change = F.explode(F.array(F.struct(_next_full_hour(F.col("first.timestamp")).alias("hour"), F.lit(1).alias("change")),
                               F.struct(_next_full_hour("closed_at").alias("hour"), F.lit(-1).alias("change"))))
    changes = (spans.select("first.warehouse_id", change.alias("c")).select("warehouse_id", "c.hour", "c.change")
               .where(F.col("hour") <= last).groupBy("warehouse_id", "hour").agg(F.sum("change").alias("change")))

    warehouse = Window.partitionBy("warehouse_id").orderBy("day")
    days = (changes.groupBy("warehouse_id", F.date_trunc("day", "hour").alias("day"))
            .agg(F.collect_list(F.struct("hour", "change")).alias("changes"), F.sum("change").alias("total"))  # 24 at most
            .withColumns({"before": F.coalesce(F.sum("total").over(warehouse.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                          "until": F.coalesce(F.lead("day").over(warehouse) - F.expr("INTERVAL 1 HOUR"), last)}))
    hours = days.select("warehouse_id", "changes", "before", F.explode(F.sequence("day", "until", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    so_far = F.reduce(F.filter("changes", lambda c: c["hour"] <= F.col("hour")), F.col("before"), lambda total, c: total + c["change"])
    return hours.select("warehouse_id", "hour", so_far.alias("open_orders")).where("open_orders > 0")


def order_status_paths(orders: DataFrame, allowed: tuple[tuple[str, str], ...] = ALLOWED_STEPS) -> DataFrame:
    """The paths that orders take through their statuses, how many took each, and its forbidden steps.

    Events at the same time are in the order of their ids; replays count once.
    """
    event = F.struct("timestamp", "event_id", "status")
    paths = (orders.where(F.col("order_id").isNotNull() & F.col("status").isNotNull())
             .groupBy("order_id").agg(F.array_sort(F.collect_set(event)).alias("events"))
             .select(F.col("events.status").alias("statuses")).groupBy("statuses").agg(F.count(F.lit(1)).alias("orders")))
    steps = F.zip_with(F.slice("statuses", F.lit(1), F.size("statuses") - 1), F.slice("statuses", F.lit(2), F.size("statuses")),
                       lambda a, b: F.concat(a, F.lit(ARROW), b))
    known = [ARROW.join(step) for step in allowed]
    forbidden = F.filter(steps, lambda step: ~step.isin(*known))
    return paths.select(F.array_join("statuses", ARROW).alias("path"), "orders",
                        F.size(forbidden).cast("bigint").alias("forbidden_steps"), F.get(forbidden, F.lit(0)).alias("first_forbidden"))
