"""Event preparation: replay removal, strict validation and lenient defaults.

Each consumer group needs certain fields.  In strict mode an event that lacks
one (NULL, or absent on the wire) is rejected and counts nowhere; in lenient
mode, as the summary exporters work, absent fields take defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.schemas import MONEY

# Fields each consumer group requires, in the order they are checked.
BEHAVIOR_FIELDS = ("action", "product_id", "category", "device", "country")
ANALYTICS_ORDER_FIELDS = ("status", "order_total")
INVENTORY_ORDER_FIELDS = ("status", "quantity", "product_id", "category", "warehouse_id")
FRAUD_ORDER_FIELDS = ("status",)
# Payments: status always; these only when the status starts a fraud check.
FRAUD_CHECKED_STATUSES = ("initiated", "success")
FRAUD_PAYMENT_FIELDS = ("amount", "account_age_days", "user_id", "payment_id", "order_id")

UNKNOWN = "unknown"


def distinct_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per event, with ``event_id`` and the ``columns`` (all if none are named).

    Replays of a message are exact copies, so equal rows are removed by hashing,
    without a sort; naming the needed columns keeps the others out of the shuffle."""
    return (events.select("event_id", *columns) if columns else events).distinct()


def all_present(fields) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


def with_fields(events: DataFrame, fields) -> DataFrame:
    """Strict mode: keep events whose required fields are all present."""
    return events.where(all_present(fields))


def payment_usable(status: Column | None = None) -> Column:
    """A payment event the fraud monitor accepts."""
    status = F.col("status") if status is None else status
    checked = status.isin(*FRAUD_CHECKED_STATUSES)
    return status.isNotNull() & (~checked | all_present(FRAUD_PAYMENT_FIELDS))


def usable_payments(payments: DataFrame) -> DataFrame:
    return payments.where(payment_usable())


def lenient_behavior(behavior: DataFrame) -> DataFrame:
    """Exporter defaults for behaviour events: dimensions become 'unknown'."""
    return behavior.select(
        "event_id", "timestamp", "user_id",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in ("action", "product_id", "category")],
        "device", "country")


def lenient_orders_for_analytics(orders: DataFrame) -> DataFrame:
    """Analytics exporter defaults: status 'unknown', order_total 0."""
    return orders.select(
        "event_id", "timestamp",
        F.coalesce("status", F.lit(UNKNOWN)).alias("status"),
        F.coalesce("order_total", F.lit(0).cast(MONEY)).alias("order_total"))


def lenient_orders_for_inventory(orders: DataFrame) -> DataFrame:
    """Inventory exporter defaults: quantity 1, dimensions 'unknown', status ''."""
    return orders.select(
        "event_id", "timestamp",
        F.coalesce("status", F.lit("")).alias("status"),
        F.coalesce("quantity", F.lit(1).cast("bigint")).alias("quantity"),
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c)
          for c in ("product_id", "category", "warehouse_id")])


def fill_event_defaults(orders: DataFrame) -> DataFrame:
    """Lenient mode for order events: one row per event with absent fields
    replaced by the exporter's defaults (``unit_price`` stays NULL)."""
    return distinct_events(orders).select(
        "event_id", "timestamp",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c)
          for c in ("order_id", "user_id", "product_id", "category")],
        F.coalesce("quantity", F.lit(1).cast("bigint")).alias("quantity"),
        "unit_price",
        F.coalesce("order_total", F.lit(0).cast(MONEY)).alias("order_total"),
        F.coalesce("status", F.lit(UNKNOWN)).alias("status"),
        F.coalesce("warehouse_id", F.lit(UNKNOWN)).alias("warehouse_id"),
    )


def _first_missing(fields) -> Column:
    reason = F.lit(None).cast("string")
    for f in reversed(fields):
        reason = F.when(F.col(f).isNull(), F.lit(f"missing {f}")).otherwise(reason)
    return reason


def _payment_reason() -> Column:
    gated = F.col("status").isin(*FRAUD_CHECKED_STATUSES)
    return F.when(F.col("status").isNull(), F.lit("missing status")).when(
        gated, _first_missing(FRAUD_PAYMENT_FIELDS))


def validate_events(behavior: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Strict mode report: every (consumer group, table, event) rejected for a
    missing required field, with the first missing field as the reason."""
    checks = [
        ("analytics", "behavior_events", behavior, _first_missing(BEHAVIOR_FIELDS)),
        ("analytics", "order_events", orders, _first_missing(ANALYTICS_ORDER_FIELDS)),
        ("inventory", "order_events", orders, _first_missing(INVENTORY_ORDER_FIELDS)),
        ("fraud", "payment_events", payments, _payment_reason()),
        ("fraud", "order_events", orders, _first_missing(FRAUD_ORDER_FIELDS)),
    ]
    parts = [
        distinct_events(df.where(reason.isNotNull()), reason.alias("reason"))
        .select(F.lit(group).alias("consumer_group"), F.lit(table).alias("source_table"),
                "event_id", "reason")
        for group, table, df, reason in checks
    ]
    return reduce(DataFrame.unionByName, parts)
