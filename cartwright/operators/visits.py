"""Browsing visits: a user's events split where the user was idle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.windows import width_seconds
from cartwright.operators.events import distinct_events


def browsing_visits(behavior: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """One row per user and visit; a visit ends when no event follows for longer than ``idle``.

    Two events in one slot of that length are never further apart, so events first add up per user,
    slot and session id.  What is left of a user is bounded by the calendar, not by the number of
    events, and only that is put in order.  ``resumed`` tells that a session id of the visit was
    already seen in an earlier one.
    """
    micros = width_seconds(idle) * 1_000_000
    events = distinct_events(behavior, "user_id", "timestamp", "session_id").where(F.col("user_id").isNotNull())
    slots = (events.groupBy("user_id", F.floor(F.unix_micros("timestamp") / micros).alias("slot"), "session_id")
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events")))

    user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(user))
    begins = F.when(pause.isNull() | (pause > micros), F.col("first"))
    visits = (slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("begins", begins)
              .select("user_id", "slot", F.last("begins", ignorenulls=True).over(user).alias("visit_start")))

    earliest = F.min("visit_start").over(Window.partitionBy("user_id", "session_id"))
    seen_before = F.col("session_id").isNotNull() & (earliest < F.col("visit_start"))
    return (slots.join(visits, ["user_id", "slot"]).groupBy("user_id", "visit_start", "session_id")
            .agg(F.max("last").alias("last"), F.sum("events").alias("events"))
            .withColumn("seen_before", seen_before)
            .groupBy("user_id", "visit_start")
            .agg(F.max("last").alias("visit_end"), F.sum("events").alias("events"), F.count("session_id").alias("sessions"),
                 F.bool_or("seen_before").alias("resumed")))
