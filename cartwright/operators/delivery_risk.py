"""How likely a marketplace order is to arrive late, from what is known when it is placed.

A logistic model weighs the time that the customer was promised, the usual delays of
the sellers and of the customer's state, the way, and the size of the order.  It is
stored with the delays it learned, so new orders are scored without learning again.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["promised", "log_promised", "seller_delay", "state_delay", "other_state", "items"]
PRIOR_DELIVERIES = 20  # a seller or state with few deliveries is taken as near the average
DAY = 86_400


def _days(start: str, end: str) -> Column:
    return (F.unix_timestamp(F.col(end).cast("timestamp")) - F.unix_timestamp(F.col(start).cast("timestamp"))) / DAY


def arrived_late() -> Column:
    """Whether a delivered order came after its estimated day."""
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date") + F.expr("INTERVAL 1 DAY")


def known_deliveries(orders: DataFrame, cutoff: str, settle_days: int) -> DataFrame:
    """Orders delivered before ``cutoff`` and placed at least ``settle_days`` before it.

    Of the orders placed right before the cut-off only quick ones have arrived; they would make delays look rare."""
    end = F.lit(cutoff).cast("timestamp_ntz")
    return orders.where((F.col("order_status") == "delivered") & (F.col("order_delivered_customer_date") < end)
                        & (F.col("order_purchase_timestamp") < end - F.expr(f"INTERVAL {settle_days} DAYS")))


def _usual_delay(deliveries: DataFrame, key: str, name: str, mean_days: float) -> DataFrame:
    """Days that deliveries of each ``key`` take longer than the average."""
    return deliveries.groupBy(key).agg((F.sum(F.col("days") - mean_days) / (F.count(F.lit(1)) + PRIOR_DELIVERIES)).alias(name))


def _features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
              seller_delays: DataFrame, state_delays: DataFrame) -> DataFrame:
    """``orders`` with FEATURES; orders without items, with unknown sellers or customers count as average."""
    sold = (items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(seller_delays, "seller_id", "left").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"), F.max("seller_delay").alias("seller_delay"), F.collect_set("seller_state").alias("from")))
    placed = (orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .join(state_delays, "customer_state", "left").join(sold, "order_id", "left"))
    promised = F.greatest(_days("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(0.0))
    other_state = F.size(F.array_except("from", F.array("customer_state"))) > 0
    return placed.withColumns({
        "promised": promised, "log_promised": F.log1p(promised), "other_state": F.coalesce(other_state.cast("double"), F.lit(0.5)),
        **{name: F.coalesce(F.col(name).cast("double"), F.lit(value)) for name, value in
           (("seller_delay", 0.0), ("state_delay", 0.0), ("items", 1.0))}})


def learn(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, folder: str, cutoff: str,
          settle_days: int = 60) -> None:
    """Learn from the orders delivered before ``cutoff`` and store the model in a new ``folder``.

    Raises ValueError if there are none."""
    past = known_deliveries(orders, cutoff, settle_days).withColumn("days", _days("order_purchase_timestamp", "order_delivered_customer_date"))
    mean_days = past.agg(F.avg("days")).first()[0]
    if mean_days is None:
        raise ValueError(f"no order was delivered before {cutoff}")
    by_seller = past.select("order_id", "days").join(items.select("order_id", "seller_id").distinct(), "order_id")
    by_state = past.select("customer_id", "days").join(customers.select("customer_id", "customer_state"), "customer_id")
    _usual_delay(by_seller, "seller_id", "seller_delay", mean_days).write.parquet(f"{folder}/sellers")
    _usual_delay(by_state, "customer_state", "state_delay", mean_days).write.parquet(f"{folder}/states")
    delays = [orders.sparkSession.read.parquet(f"{folder}/{name}") for name in ("sellers", "states")]
    rows = _features(past, items, customers, sellers, *delays).select(arrived_late().cast("double").alias("label"), *FEATURES)
    rows.write.parquet(f"{folder}/examples")  # read once for every step of the fit
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(orders.sparkSession.read.parquet(f"{folder}/examples"))
    LogisticRegression(maxIter=50, regParam=1e-4).fit(examples).write().save(f"{folder}/classifier")


def late_risk(spark: SparkSession, folder: str, orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """order_id and late_risk, from 0 to 1, of each of ``orders`` by the model stored in ``folder``."""
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date")
    rows = _features(placed, items, customers, sellers, *(spark.read.parquet(f"{folder}/{name}") for name in ("sellers", "states")))
    model = LogisticRegressionModel.load(f"{folder}/classifier")
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    # with one kind of outcome among the examples the model knows one or two classes
    chance = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return scored.select("order_id", chance.alias("late_risk"))
