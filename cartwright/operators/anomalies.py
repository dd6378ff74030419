"""Hours and days that differ from what is normal for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.windows import utc_day
from cartwright.operators.events import distinct_events

HOURLY_METRICS = ("behavior_events", "order_events", "total_revenue")

SKETCH_SIZE = 800  # errs by about 0.4% of the ranks
PROBES = 400


def metric_anomalies(windows: DataFrame, times: float = 5.0, metrics: tuple[str, ...] = HOURLY_METRICS) -> DataFrame:
    """Windows whose value is further from the median of their hour of the day than ``times`` the median distance.

    ``windows`` has one row per hour of the whole period, idle hours included.  Medians ignore
    the outliers that they are to find."""
    values = (windows.select("window_start", *[F.col(name).cast("double").alias(name) for name in metrics])
              .unpivot("window_start", list(metrics), "metric", "value").withColumn("hour", F.hour("window_start")))
    normal = values.groupBy("metric", "hour").agg(F.median("value").alias("normal"))
    distances = values.join(normal, ["metric", "hour"]).withColumn("distance", F.abs(F.col("value") - F.col("normal")))
    spread = distances.groupBy("metric", "hour").agg(F.median("distance").alias("spread"))
    return (distances.join(spread, ["metric", "hour"]).where(F.col("distance") > times * F.col("spread"))
            .select("window_start", "metric", "value", "normal", "spread"))


def store_daily_values(orders: DataFrame, path: str) -> None:
    """Write one mergeable summary of the values of placed orders per day: day, orders and a quantile sketch."""
    placed = distinct_events(orders, "timestamp", "status", "order_total").where(
        (F.col("status") == "placed") & F.col("order_total").isNotNull())
    (placed.groupBy(utc_day("timestamp").alias("day"))
     .agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double(F.col("order_total").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))
     .write.parquet(path))


def order_value_drift(spark: SparkSession, path: str, baseline_days: int = 14) -> DataFrame:
    """Days whose order values are spread differently from those of the days before, from stored daily summaries.

    ``distance`` is the largest difference between the two shares of orders up to some amount; it
    is looked for at the quantiles of both.  A day has drifted if that is too much for chance."""
    days = spark.read.parquet(path)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(baseline_days)))
    baseline = (days.select(F.col("sketch").alias("part"), F.col("orders").alias("n"), "day", ahead.alias("ahead"))
                .groupBy(F.date_add("day", F.col("ahead")).alias("day"))
                .agg(F.sum("n").alias("baseline_orders"), F.kll_merge_agg_double("part", F.lit(SKETCH_SIZE)).alias("baseline")))
    shares = F.array(*[F.lit((number + 0.5) / PROBES) for number in range(PROBES)])
    both = days.join(baseline, "day").withColumns({
        "own": F.kll_sketch_get_quantile_double("sketch", shares), "others": F.kll_sketch_get_quantile_double("baseline", shares)})

    def share_up_to(amount: Column, quantiles: str) -> Column:
        return F.size(F.filter(quantiles, lambda quantile: quantile <= amount)) / PROBES

    apart = F.transform(F.array_union("own", "others"), lambda amount: F.abs(share_up_to(amount, "own") - share_up_to(amount, "others")))
    by_chance = 1.63 * F.sqrt(1 / F.col("orders") + 1 / F.col("baseline_orders"))
    return (both.select("day", "orders", "baseline_orders", F.array_max(apart).alias("distance"))
            .withColumn("drifted", F.col("distance") > F.greatest(F.lit(0.05), by_chance)))


def store_daily_audiences(behavior: DataFrame, path: str, lg_entries: int = 15) -> None:
    """Write one mergeable summary of the users of each category and day."""
    seen = behavior.where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    (seen.groupBy(utc_day("timestamp").alias("day"), "category")
     .agg(F.theta_sketch_agg("user_id", F.lit(lg_entries)).alias("users")).write.parquet(path))


def category_audiences(spark: SparkSession, path: str, first: str | None = None, last: str | None = None,
                       lg_entries: int = 15) -> DataFrame:
    """Users of each pair of categories, and users they share, over a span of days, from stored daily summaries."""
    days = spark.read.parquet(path).where(F.col("day").between(F.coalesce(F.lit(first).cast("date"), F.col("day")),
                                                              F.coalesce(F.lit(last).cast("date"), F.col("day"))))
    # one row per category: pairs come from all of them
    audiences = days.groupBy("category").agg(F.theta_union_agg("users", F.lit(lg_entries)).alias("users"))
    others = audiences.select(F.col("category").alias("other_category"), F.col("users").alias("others"))
    return audiences.join(others, F.col("category") < F.col("other_category")).select(
        "category", "other_category", F.theta_sketch_estimate("users").cast("double").alias("users"),
        F.theta_sketch_estimate("others").cast("double").alias("other_users"),
        F.theta_sketch_estimate(F.theta_intersection("users", "others")).cast("double").alias("shared"))
