"""The marketplace warehouse run and its analytics jobs.

``marketplace_star_build`` stages the raw tables as views, writes each
dimension and fact as a fully replaced table, builds the order-payment join
inline and takes the first review snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import delivery_risk, history, marts, places
from cartwright.session import work_folder
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable

REVIEW_CHECK_COLUMNS = ["review_score", "review_comment_message"]


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def staged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {src: marts.stage(_raw(spark, tables_dir, raw), raw) for src, raw in marts.STAGING.items()}


def snapshot_reviews(spark: SparkSession, history_root: str, reviews: DataFrame, as_of: str) -> DataFrame:
    """One run of the review history: check score and message null-safely;
    the history table keeps every version between runs."""
    table = VersionedTable(spark, history_root)
    source = marts.review_snapshot_source(reviews)
    return table.replace(history.snapshot(table.read(), source, "review_id", REVIEW_CHECK_COLUMNS, as_of))


def star_relations(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions and facts from the staging relations; the seed is the
    category translation lookup."""
    seed = src["src_category_translation"]
    return {
        "dim_customers": marts.dim_customers(src["src_customers"]),
        "dim_orders": marts.dim_orders(src["src_orders"]),
        "dim_sellers": marts.dim_sellers(src["src_sellers"]),
        "dim_product_category": marts.dim_product_category(seed),
        "dim_products_translated": marts.dim_products_translated(src["src_products"], seed),
        "fct_payments": marts.fct_payments(src["src_payments"]),
        "fct_reviews": marts.fct_reviews(src["src_reviews"]),
        "fct_orders": marts.fct_orders(src["src_orders"], src["src_payments"]),
        "fct_products": marts.fct_products(src["src_products"], seed),
    }


def marketplace_star_build(spark: SparkSession, tables_dir: str,
                           first_snapshot_at: str = "2026-01-10 00:00:00") -> DataFrame:
    """Run the whole marketplace warehouse; row count per relation."""
    root = work_folder(spark, "marketplace")
    src = staged(spark, tables_dir)
    for name, df in src.items():
        df.createOrReplaceTempView(name)
    written = {}
    for name, df in star_relations(src).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        written[name] = spark.read.parquet(f"{root}/{name}")
    written["snap_reviews"] = snapshot_reviews(spark, f"{root}/snap_reviews", src["src_reviews"],
                                               first_snapshot_at)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
              for name, df in {**src, **written}.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- single relations

def _relation(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return star_relations(staged(spark, tables_dir))[name]
    job.__name__ = name
    job.__doc__ = f"The marketplace warehouse's {name}."
    return job


dim_customers = _relation("dim_customers")
dim_orders = _relation("dim_orders")
dim_sellers = _relation("dim_sellers")
dim_product_category = _relation("dim_product_category")
dim_products_translated = _relation("dim_products_translated")
fct_payments = _relation("fct_payments")
fct_reviews = _relation("fct_reviews")
fct_orders = _relation("fct_orders")
fct_products = _relation("fct_products")


def src_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged locations of zip code prefixes; no dimension or fact is built on them."""
    return marts.src_geolocation(_raw(spark, tables_dir, "raw_geolocation"))


# ---------------------------------------------------------------- analytics

def seller_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.seller_monthly_revenue(_raw(spark, tables_dir, "raw_order_items"),
                                        _raw(spark, tables_dir, "raw_orders"))


def delivery_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.delivery_delay_by_state(_raw(spark, tables_dir, "raw_orders"),
                                         _raw(spark, tables_dir, "raw_customers"))


def review_score_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.review_score_by_category(*(_raw(spark, tables_dir, n) for n in (
        "raw_order_reviews", "raw_order_items", "raw_products", "raw_category_translation")))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.payment_type_mix(_raw(spark, tables_dir, "raw_order_payments"))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.repeat_customers(_raw(spark, tables_dir, "raw_customers"),
                                  _raw(spark, tables_dir, "raw_orders"))


def orders_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.orders_without_payment(_raw(spark, tables_dir, "raw_orders"),
                                        _raw(spark, tables_dir, "raw_order_payments"))


def order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.order_payment_reconciliation(_raw(spark, tables_dir, "raw_order_items"),
                                              _raw(spark, tables_dir, "raw_order_payments"))


def seller_review_leaderboard(spark: SparkSession, tables_dir: str, min_reviews: int = 5) -> DataFrame:
    return marts.seller_review_leaderboard(_raw(spark, tables_dir, "raw_order_reviews"),
                                           _raw(spark, tables_dir, "raw_order_items"), min_reviews)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_cohorts(_raw(spark, tables_dir, "raw_orders"), _raw(spark, tables_dir, "raw_customers"))


def shipping_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.shipping_routes(*(_raw(spark, tables_dir, n) for n in (
        "raw_order_items", "raw_orders", "raw_customers", "raw_sellers", "raw_geolocation")))


def nearest_sellers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return places.nearest_sellers(*(_raw(spark, tables_dir, n) for n in ("raw_customers", "raw_sellers", "raw_geolocation")), k)


def city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name for the spellings of each city among customers, sellers and locations."""
    tables = {"raw_customers": "customer", "raw_sellers": "seller", "raw_geolocation": "geolocation"}
    return places.city_spellings(reduce(DataFrame.unionByName, [
        _raw(spark, tables_dir, name).select(F.col(f"{who}_state").alias("state"), F.col(f"{who}_city").alias("city"),
                                             F.col(f"{who}_zip_code_prefix").alias("zip")) for name, who in tables.items()]))


def late_delivery_risk(spark: SparkSession, tables_dir: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """How likely each order placed since ``cutoff`` is to arrive late, learned from the deliveries before it."""
    folder = f"{work_folder(spark, 'late-delivery-risk')}/model"
    orders, *others = (_raw(spark, tables_dir, n) for n in ("raw_orders", "raw_order_items", "raw_customers", "raw_sellers"))
    delivery_risk.learn(orders, *others, folder, cutoff)
    new = orders.where(F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    return delivery_risk.late_risk(spark, folder, new, *others)
