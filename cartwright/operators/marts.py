"""The marketplace warehouse: staging, dimensions, facts and its analytics.

Staging selects each raw table's columns unchanged.  Dimensions and facts
are projections or left joins; nothing is de-duplicated or cleaned, so an
order with three payments gives three ``fct_orders`` rows and a padded or
differently cased category finds no English name.  Analytics aggregate each
side on the join key before joining wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.geo import great_circle_km
from cartwright.operators.fraud import latest_per_key
from cartwright.operators.ordering import top_k, values_at_ranks
from cartwright.schemas import MARKETPLACE_RAW, MONEY

UNKNOWN = "unknown"

STAGING = {  # staging relation -> raw table it selects
    "src_customers": "raw_customers",
    "src_orders": "raw_orders",
    "src_order_items": "raw_order_items",
    "src_payments": "raw_order_payments",
    "src_reviews": "raw_order_reviews",
    "src_products": "raw_products",
    "src_sellers": "raw_sellers",
    "src_category_translation": "raw_category_translation",
}


def stage(raw: DataFrame, raw_name: str) -> DataFrame:
    """A staging relation: the raw table's declared columns, unchanged."""
    return raw.select(*[f.name for f in MARKETPLACE_RAW[raw_name].fields])


def src_geolocation(raw: DataFrame) -> DataFrame:
    return raw.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                      "geolocation_city", "geolocation_state")


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state")


def dim_orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                         "order_estimated_delivery_date")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_product_category(seed: DataFrame) -> DataFrame:
    return seed.select(F.col("product_category_name").alias("category_name_pt"),
                       F.col("product_category_name_english").alias("category_name_en"))


def fct_payments(payments: DataFrame) -> DataFrame:
    return payments.select("order_id", "payment_sequential", "payment_type",
                           "payment_installments", "payment_value")


def fct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "order_id", "review_score", "review_creation_date")


def fct_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment of each order; an unpaid order keeps one row with
    a NULL value.  Payments of unknown orders appear nowhere."""
    enriched = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        payments.select("order_id", "payment_value"), "order_id", "left")
    return enriched.select("order_id", "customer_id", "order_purchase_timestamp", "payment_value")


def dim_products_translated(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category (exact match) and sizes."""
    joined = products.join(translation, "product_category_name", "left")
    return joined.select("product_id", "product_category_name_english", "product_weight_g",
                         "product_length_cm", "product_height_cm", "product_width_cm")


def fct_products(products: DataFrame, seed: DataFrame) -> DataFrame:
    """Products with their original category and the seed's English name."""
    names = seed.select("product_category_name", F.col("product_category_name_english").alias("category_name_en"))
    joined = products.select("product_id", "product_category_name").join(names, "product_category_name", "left")
    return joined.select("product_id", "product_category_name", "category_name_en")


def review_snapshot_source(reviews: DataFrame) -> DataFrame:
    """One row per review id: latest answer, ties to the greatest order id."""
    return latest_per_key(reviews, "review_id", ["review_answer_timestamp", "order_id"])


# ---------------------------------------------------------------- analytics

def seller_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items, revenue and freight per seller and purchase month, for orders
    not canceled or unavailable."""
    live = orders.where(~F.col("order_status").isin("canceled", "unavailable")).select(
        "order_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    return (items.select("order_id", "seller_id", "price", "freight_value").join(live, "order_id")
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast(MONEY).alias("revenue"),
                 F.sum("freight_value").cast(MONEY).alias("freight")))


def _micros(ts) -> F.Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, the share delivered after the estimated day and the
    mean days from purchase to delivery, per customer state."""
    delivered = orders.where((F.col("order_status") == "delivered")
                             & F.col("order_delivered_customer_date").isNotNull())
    late = (F.col("order_delivered_customer_date")
            > F.col("order_estimated_delivery_date") + F.expr("INTERVAL 1 DAY"))
    days = (_micros("order_delivered_customer_date") - _micros("order_purchase_timestamp")) / 86_400_000_000
    per_state = (delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
                 .groupBy("customer_state")
                 .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"),
                      F.avg(days).alias("avg_days")))
    return per_state.select("customer_state", "delivered", "late",
                            (F.col("late") / F.col("delivered")).alias("late_share"), "avg_days")


def order_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct (order, English category) pairs; NULL, unmatched or missing
    products give ``unknown``."""
    cats = products.select("product_id", "product_category_name").join(translation, "product_category_name", "left")
    joined = items.select("order_id", "product_id").join(
        cats.select("product_id", "product_category_name_english"), "product_id", "left")
    return joined.select("order_id", F.coalesce("product_category_name_english", F.lit(UNKNOWN))
                         .alias("category")).distinct()


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame,
                             translation: DataFrame) -> DataFrame:
    """Mean review score and review count per English category; a review
    counts once per distinct category of its order."""
    linked = reviews.select("review_id", "order_id", "review_score").join(
        order_categories(items, products, translation), "order_id")
    return linked.groupBy("category").agg(F.count(F.lit(1)).alias("reviews"),
                                           F.avg("review_score").alias("avg_score"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Rows, orders, value, share of all value and mean installments per type."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"), F.avg("payment_installments").alias("avg_installments"))
    everything = Window.partitionBy()  # over the handful of payment types only
    return per_type.select(
        "payment_type", "payments", "orders", F.col("value").cast(MONEY).alias("value"),
        F.try_divide(F.col("value").cast("double") * 100, F.sum("value").over(everything).cast("double")).alias("share"),
        "avg_installments")


def repeat_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """People (unique customer ids) with at least two distinct orders."""
    per_person = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
                  .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                  .groupBy("customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("orders"),
                       F.min("order_purchase_timestamp").alias("first_purchase"),
                       F.max("order_purchase_timestamp").alias("last_purchase")))
    return per_person.where(F.col("orders") >= 2)


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return (orders.select("order_id", "order_status", "order_purchase_timestamp")
            .join(payments.select("order_id"), "order_id", "left_anti"))


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from items plus freight.  Both sides
    are reduced to one row per order before the join."""
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_value"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    both = item_totals.join(paid, "order_id", "full_outer").select(
        "order_id", F.coalesce("items_value", F.lit(0)).cast(MONEY).alias("items_value"),
        F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"))
    return (both.where(F.col("items_value") != F.col("paid"))
            .withColumn("difference", (F.col("paid") - F.col("items_value")).cast(MONEY)))


def seller_review_leaderboard(reviews: DataFrame, items: DataFrame, min_reviews: int = 5,
                              k: int = 20) -> DataFrame:
    """The best mean review scores among sellers with enough reviewed orders."""
    sellers = items.select("order_id", "seller_id").distinct()
    per_seller = (reviews.select("review_id", "order_id", "review_score").join(sellers, "order_id")
                  .groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))
                  .where(F.col("reviews") >= min_reviews))
    ranked = top_k(per_seller, [F.desc("avg_score"), F.desc("reviews"), F.asc("seller_id")], k)
    return ranked.select("rank", "seller_id", "reviews", "avg_score")


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and month since, the customers who bought and their purchases."""
    months = (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_unique_id"))))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    found = months.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("customers"),
                                                F.sum("orders").alias("orders"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return found.withColumn("share", F.col("customers") / size)


def zip_places(geolocation: DataFrame) -> DataFrame:
    """Median latitude and median longitude of each zip prefix over its distinct valid coordinates."""
    points = (geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"),
                                 F.col("geolocation_lng").alias("lng"))
              .where("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180").distinct())

    def median(name: str) -> DataFrame:
        middle = values_at_ranks(points, ["zip"], name, F.floor(F.col(name) * 1000),
                                 lambda n: F.array(F.floor((n + 1) / 2), F.floor((n + 2) / 2)))
        return middle.groupBy("zip").agg(F.avg(name).alias(name))

    return median("lat").join(median("lng"), "zip")


def shipping_routes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                    geolocation: DataFrame) -> DataFrame:
    """Per seller state and customer state, the items shipped, their mean freight and mean distance.

    Items are summed per pair of zip prefixes before these are located."""
    routes = (items.select("order_id", "seller_id", "freight_value").join(orders.select("order_id", "customer_id"), "order_id")
              .join(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id")
              .join(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id")
              .groupBy("seller_state", "customer_state", F.col("seller_zip_code_prefix").alias("seller_zip"),
                       F.col("customer_zip_code_prefix").alias("customer_zip"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("freight_value").alias("freight")))
    places = zip_places(geolocation)
    for side in ("seller", "customer"):
        routes = routes.join(places.select(F.col("zip").alias(f"{side}_zip"), F.col("lat").alias(f"{side}_lat"),
                                           F.col("lng").alias(f"{side}_lng")), f"{side}_zip", "left")
    km = great_circle_km(*[F.col(name) for name in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    located = F.sum(F.when(F.col("km").isNotNull(), F.col("n")))
    return (routes.withColumn("km", km).groupBy("seller_state", "customer_state")
            .agg(F.sum("n").alias("items"), (F.sum("freight").cast("double") / F.sum("n")).alias("avg_freight"),
                 F.coalesce(located, F.lit(0)).alias("located"),
                 (F.sum(F.col("km") * F.col("n")) / located).alias("avg_km")))
