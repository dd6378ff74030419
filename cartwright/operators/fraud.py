"""Fraud rules, alerts and the fraud monitor's window report.

Rules are stateless: the account age travels on the payment event, so no join
is needed.  Only payments whose status starts a check (``initiated`` or
``success``) with every checked field present are tested, and the first
matching rule wins, so an event raises at most one alert:

* amount above 50,000 on an account younger than 7 days: HIGH,
  ``new_account_large_payment``;
* otherwise amount above 200,000: MEDIUM, ``very_large_payment``.

An opt-in third rule raises a LOW ``failed_payment`` alert for every failed
payment.  Thresholds are parameters and strict (``>`` and ``<``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.text import severity_marker, whole_rupees
from cartwright.functions.windows import DEFAULT_WINDOW, window_start
from cartwright.operators.events import (FRAUD_CHECKED_STATUSES, FRAUD_PAYMENT_FIELDS, all_present,
                                         distinct_events, payment_usable)
from cartwright.operators.ordering import global_rank
from cartwright.schemas import ALERT as ALERT_SCHEMA

LARGE_AMOUNT = 50_000
NEW_ACCOUNT_DAYS = 7
VERY_LARGE_AMOUNT = 200_000

ALERT_COLUMNS = ("alert_id", "alert_time", "rule", "severity", "user_id", "payment_id",
                 "order_id", "amount", "detail")


def fraud_alerts(payments: DataFrame, large_amount: float = LARGE_AMOUNT,
                 new_account_days: int = NEW_ACCOUNT_DAYS,
                 very_large_amount: float = VERY_LARGE_AMOUNT,
                 failed_payment_rule: bool = False, keep_event_id: bool = False) -> DataFrame:
    """One alert per distinct payment event that a rule flags (with the
    event's id as a last column when ``keep_event_id``)."""
    status, amount, age = F.col("status"), F.col("amount"), F.col("account_age_days")
    checked = status.isin(*FRAUD_CHECKED_STATUSES) & all_present(FRAUD_PAYMENT_FIELDS)
    high = checked & (amount > F.lit(large_amount)) & (age < F.lit(new_account_days))
    medium = checked & ~high & (amount > F.lit(very_large_amount))
    low = F.lit(failed_payment_rule) & (status == "failed") & F.col("payment_id").isNotNull()

    rule = (F.when(high, "new_account_large_payment").when(medium, "very_large_payment")
            .when(low, "failed_payment"))
    severity = F.when(high, "HIGH").when(medium, "MEDIUM").when(low, "LOW")
    detail = (F.when(high, F.concat(F.lit("account age="), age.cast("string"),
                                    F.lit(" days, amount=Rs."), whole_rupees(amount)))
              .when(medium, F.concat(F.lit("amount=Rs."), whole_rupees(amount),
                                     F.lit(" exceeds threshold")))
              .when(low, F.concat(F.lit("payment failed via "),
                                  F.coalesce(F.col("payment_method"), F.lit("unknown")))))
    statuses = list(FRAUD_CHECKED_STATUSES) + (["failed"] if failed_payment_rule else [])
    candidates = distinct_events(payments.where(status.isin(*statuses) & rule.isNotNull()),
                                 "timestamp", "status", "payment_method", *FRAUD_PAYMENT_FIELDS)
    return (candidates
            .select(F.concat(F.lit("alert-"), F.col("payment_id")).alias("alert_id"),
                    F.col("timestamp").alias("alert_time"), rule.alias("rule"),
                    severity.alias("severity"), "user_id", "payment_id", "order_id", "amount",
                    detail.alias("detail"), *(["event_id"] if keep_event_id else [])))


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The newest row of each key: greatest ``order`` tuple, NULLs lowest.

    A grouped ``max_by`` rather than a ranking window, so each key is reduced
    by partial aggregation before the shuffle and a hot key never lands whole
    in one task."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(best.alias("_row")).select("_row.*")


def dedup_latest_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert id: the latest, then greatest (rule, amount, detail,
    user, order)."""
    return latest_per_key(alerts, "alert_id",
                          ["alert_time", "rule", "amount", "detail", "user_id", "order_id"])


def alert_feed(alerts: DataFrame) -> DataFrame:
    """The dashboard's alert table, newest first, with display formatting."""
    order = [F.desc("alert_time"), F.asc("alert_id"), F.asc("rule"), F.asc("detail"),
             F.asc("user_id"), F.asc("amount")]
    shown = alerts.select(
        "alert_time", "alert_id", "rule", "detail", "amount",
        F.date_format("alert_time", "HH:mm:ss").alias("time"),
        F.concat(severity_marker(F.col("severity")), F.lit(" "),
                 F.coalesce(F.col("severity"), F.lit(""))).alias("severity"),
        F.col("user_id").alias("user"),
        F.col("user_id"),
        F.concat(F.lit("Rs."), whole_rupees(F.col("amount"))).alias("amount_text"))
    return global_rank(shown, order).select(
        "rank", "time", "severity", "rule", "user", F.col("amount_text").alias("amount"))


def recent_alerts(alerts: DataFrame, width: str = DEFAULT_WINDOW, k: int = 3) -> DataFrame:
    """The ``k`` most recent alerts of each window (all when fewer)."""
    w = Window.partitionBy("window_start").orderBy(F.desc("alert_time"), F.desc("alert_id"),
                                                   F.desc("rule"), F.desc("detail"))
    return (alerts.withColumn("window_start", window_start("alert_time", width))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int"), "alert_id", "alert_time", "rule",
                    "severity", "user_id", "amount"))


def fraud_window_summary(payments: DataFrame, orders: DataFrame, alerts: DataFrame,
                         width: str = DEFAULT_WINDOW) -> DataFrame:
    """The fraud monitor's report per window: payments, failed payments,
    alerts raised, order events and cancelled orders."""
    def flags(ts: Column, **counts: Column) -> list[Column]:
        names = ("payments", "failed_payments", "alerts", "order_events", "cancelled_orders")
        return [window_start(ts, width).alias("window_start")] + [
            counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names]

    p = distinct_events(payments.where(payment_usable()), "timestamp", "status").select(*flags(
        F.col("timestamp"), payments=F.lit(1),
        failed_payments=(F.col("status") == "failed").cast("int")))
    a = alerts.select(*flags(F.col("alert_time"), alerts=F.lit(1)))
    o = distinct_events(orders.where(F.col("status").isNotNull()), "timestamp", "status").select(*flags(
        F.col("timestamp"), order_events=F.lit(1),
        cancelled_orders=(F.col("status") == "cancelled").cast("int")))
    return (p.unionByName(a).unionByName(o).groupBy("window_start")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("payments", "failed_payments", "alerts", "order_events", "cancelled_orders")]))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Uniqueness test: each non-null value occurring more than once, with
    its number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.col(column).alias("unique_field"), "n_records"))


def alert_messages(alerts: DataFrame, topic: str = "shop.fraud.alerts") -> DataFrame:
    """Alerts as log messages keyed by user: ``raised_at`` is epoch seconds
    with microseconds, money a JSON number."""
    raised_at = (F.unix_micros("alert_time").cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")
    value = F.to_json(F.struct(
        "alert_id", raised_at.alias("raised_at"), "rule", "severity", "user_id", "payment_id",
        "order_id", "amount", "detail"))
    return alerts.select(F.lit(topic).alias("topic"), F.col("user_id").alias("key"),
                         value.alias("value"))


def alert_lifecycle(payments: DataFrame, fct_fraud: DataFrame) -> DataFrame:
    """Per payment, its alerts from initiated and from success events, and the one that the fraud fact kept.

    ``replaced`` tells whether the fact's alert took the place of an earlier one."""
    alerts = [fraud_alerts(payments.where(F.col("status") == status)).withColumn("status", F.lit(status))
              for status in FRAUD_CHECKED_STATUSES]
    newest = F.struct("alert_time", "rule", "amount", "detail", "user_id", "order_id", "severity")
    found = alerts[0].unionByName(alerts[1]).groupBy("payment_id").agg(
        *[f for status in FRAUD_CHECKED_STATUSES for f in (
            F.count_if(F.col("status") == status).alias(f"{status}_alerts"),
            F.max(F.when(F.col("status") == status, newest)).alias(status))],
        F.min("alert_time").alias("first_time"))
    fact = fct_fraud.select("payment_id", F.col("alert_time").cast("timestamp").alias("fact_time"),
                            F.col("severity").alias("fact_severity"))
    return found.join(fact, "payment_id", "left").select(
        "payment_id", *[c for status in FRAUD_CHECKED_STATUSES for c in (
            F.col(f"{status}_alerts"), F.col(status)["alert_time"].alias(f"{status}_at"),
            F.col(status)["severity"].alias(f"{status}_severity"))],
        "fact_time", "fact_severity", (F.col("first_time") < F.col("fact_time")).alias("replaced"))
