"""What customers do before and after an order, across the event streams.

A user or session may own a large share of all events.  So every job first
reduces events to one row per small key, and the one that needs an order of
events cuts each user's history into hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.windows import window_start
from cartwright.operators.events import UNKNOWN, distinct_events
from cartwright.operators.ordering import values_at_ranks
from cartwright.schemas import MONEY

STAGES = (("placed", "confirmed"), ("confirmed", "packed"), ("packed", "shipped"), ("shipped", "delivered"))
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def conversion_funnel(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product, the users who viewed it and those who then carted or ordered it.

    Only the first view and the last cart and order event of a user matter."""
    browsed = behavior.where(F.col("action").isin("view", "add_to_cart")).select(
        "product_id", "user_id", "timestamp", F.col("action").alias("step"))
    bought = orders.where(F.col("status") == "placed").select(
        "product_id", "user_id", "timestamp", F.lit("buy").alias("step"))

    def times(step: str):
        return F.when(F.col("step") == step, F.col("timestamp"))

    users = (browsed.unionByName(bought).dropna(subset=["product_id", "user_id"]).groupBy("product_id", "user_id")
             .agg(F.min(times("view")).alias("viewed"), F.max(times("add_to_cart")).alias("carted"),
                  F.max(times("buy")).alias("bought")).where(F.col("viewed").isNotNull()))
    products = users.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))
    return products.select("*", (F.col("carters") / F.col("viewers")).alias("cart_rate"),
                           (F.col("buyers") / F.col("viewers")).alias("buy_rate"))


def order_stage_times(orders: DataFrame) -> DataFrame:
    """Per warehouse and fulfilment stage, the time from one status to the next.

    An order reaches a status with its earliest event of that status.  Orders that
    reached the second status before the first are counted apart."""
    statuses = [STAGES[0][0], *(after for _, after in STAGES)]
    event = F.struct("timestamp", "event_id", "warehouse_id")
    reached = (orders.where(F.col("order_id").isNotNull() & F.col("status").isin(*statuses)).groupBy("order_id")
               .agg(*[F.min(F.when(F.col("status") == status, event)).alias(status) for status in statuses]))
    steps = reached.select(F.inline(F.array(*[F.struct(
        F.coalesce(F.col(after)["warehouse_id"], F.lit(UNKNOWN)).alias("warehouse_id"), F.lit(after).alias("stage"),
        (F.unix_micros(F.col(after)["timestamp"]) - F.unix_micros(F.col(before)["timestamp"])).alias("micros"))
        for before, after in STAGES]))).where(F.col("micros").isNotNull())
    keys, in_order = ["warehouse_id", "stage"], F.col("micros") >= 0
    stages = steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~in_order).alias("out_of_order"),
        (F.avg(F.when(in_order, F.col("micros"))) / MICROS_PER_HOUR).alias("mean_hours"))
    slowest = values_at_ranks(steps.where(in_order), keys, "micros", F.floor(F.col("micros") / MICROS_PER_SECOND),
                              lambda n: F.array(F.ceil(n * 95 / 100)))
    return stages.join(slowest, keys, "left").select(
        *keys, "orders", "out_of_order", "mean_hours", (F.col("micros") / MICROS_PER_HOUR).alias("p95_hours"))


def products_viewed_together(behavior: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` others viewed in most of the same sessions.

    A session holds a product once, so it makes no more pairs than the catalogue has."""
    views = (behavior.where((F.col("action") == "view") & F.col("session_id").isNotNull()
                            & F.col("product_id").isNotNull()).select("session_id", "product_id").distinct())
    others = views.withColumnRenamed("product_id", "other_product_id")
    pairs = (views.join(others, "session_id").where("product_id < other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("sessions")))
    both = pairs.unionByName(pairs.select(F.col("other_product_id").alias("product_id"),
                                          F.col("product_id").alias("other_product_id"), "sessions"))
    by_sessions = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "other_product_id")
    viewed = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewed"))
    return (both.withColumn("rank", F.row_number().over(by_sessions)).where(F.col("rank") <= k)
            .join(viewed, "product_id")
            .select("product_id", "rank", "other_product_id", "sessions",
                    (F.col("sessions") / F.col("viewed")).alias("share")))


def revenue_attribution(orders: DataFrame, behavior: DataFrame) -> DataFrame:
    """Placed orders and their value by device and country of the user's last browsing event before.

    The event is looked for in the order's own hour first, then among the last ones of earlier hours."""
    placed = distinct_events(orders.where(F.col("status") == "placed")
                             .select("event_id", "timestamp", "user_id", "order_total"))
    touch = F.struct("timestamp", "event_id", "device", "country").alias("touch")
    rows = (behavior.where(F.col("user_id").isNotNull())
            .select("user_id", "timestamp", "event_id", touch, F.lit(False).alias("is_order"),
                    F.lit(None).cast(MONEY).alias("order_total"))
            .unionByName(placed.where(F.col("user_id").isNotNull()).withColumn("is_order", F.lit(True)),
                         allowMissingColumns=True)
            .withColumn("hour", window_start("timestamp", "1 hour")))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before_hour = (rows.groupBy("user_id", "hour").agg(F.max("touch").alias("touch"))
                   .select("user_id", "hour", F.max("touch").over(earlier).alias("before")))
    so_far = (Window.partitionBy("user_id", "hour").orderBy("timestamp", "is_order", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    touched = (rows.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far)).where("is_order")
               .join(before_hour, ["user_id", "hour"])
               .select("order_total", F.coalesce("touch", "before").alias("touch")))
    credited = touched.unionByName(placed.where(F.col("user_id").isNull()).select("order_total"),
                                   allowMissingColumns=True)

    def of_touch(name: str):
        return F.when(F.col("touch").isNull(), "none").otherwise(F.coalesce(F.col("touch")[name], F.lit(UNKNOWN)))

    return (credited.groupBy(of_touch("device").alias("device"), of_touch("country").alias("country"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_total"), F.lit(0)).cast(MONEY).alias("revenue")))


def order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, when it was placed and paid, its payments, and what was paid and refunded."""
    status = F.col("status")
    placed = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.when(status == "placed", F.col("timestamp"))).alias("placed_at"),
        F.coalesce(F.bool_or(status == "cancelled"), F.lit(False)).alias("cancelled"),
        F.max("order_total").alias("order_total"))
    events = distinct_events(payments.where(F.col("order_id").isNotNull())
                             .select("event_id", "timestamp", "order_id", "payment_id", "status", "amount"))
    paid = events.groupBy("order_id").agg(
        F.count_distinct("payment_id").alias("payments"),
        F.min(F.when(status == "success", F.col("timestamp"))).alias("paid_at"),
        *[F.sum(F.when(status == name, F.col("amount"))).alias(column)
          for name, column in (("success", "paid"), ("refunded", "refunded"))])
    return placed.join(paid, "order_id", "left").select(
        "order_id", "placed_at", "cancelled", "order_total", F.coalesce("payments", F.lit(0)).alias("payments"),
        "paid_at", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("paid", "refunded")])
