"""Declared schemas of every record the jobs read or write.

Money is ``decimal(18,2)`` so sums are exact; counts are ``bigint``; event
time is ``timestamp`` (an instant, shown in UTC); warehouse report times are
UTC wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

MONEY = DecimalType(18, 2)


def _schema(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type"`` with our type names."""
    types = {
        "string": StringType(), "bigint": LongType(), "int": IntegerType(), "money": MONEY,
        "double": DoubleType(), "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
        "binary": BinaryType(), "boolean": BooleanType(), "date": DateType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# The message log, as a log consumer (or Spark's Kafka source) presents it.
LOG = _schema("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp")

BEHAVIOR = _schema("event_id string, user_id string, timestamp timestamp, action string, "
                   "product_id string, category string, price money, device string, "
                   "country string, session_id string")

ORDER = _schema("event_id string, timestamp timestamp, order_id string, user_id string, "
                "product_id string, category string, quantity bigint, unit_price money, "
                "order_total money, status string, warehouse_id string")

PAYMENT = _schema("event_id string, timestamp timestamp, payment_id string, order_id string, "
                  "user_id string, amount money, currency string, payment_method string, "
                  "status string, account_age_days bigint")

ALERT = _schema("alert_id string, alert_time timestamp, rule string, severity string, "
                "user_id string, payment_id string, order_id string, amount money, "
                "detail string")

DEAD_LETTER = _schema("consumer_group string, source_topic string, source_partition int, "
                      "source_offset bigint, failed_at timestamp, error string, "
                      "original_message string")

ANALYTICS_SUMMARY = _schema(
    "window_start timestamp, behavior_events bigint, top_action string, top_product string, "
    "top_category string, order_events bigint, avg_order_value money, total_revenue money, "
    "orders_placed bigint, orders_delivered bigint, orders_cancelled bigint")

INVENTORY_SUMMARY = _schema(
    "window_start timestamp, order_events bigint, units_ordered bigint, units_delivered bigint, "
    "units_cancelled bigint, fulfillment_rate double, top_warehouse string, top_product string, "
    "top_category string, orders_placed bigint, orders_delivered bigint, "
    "orders_cancelled bigint")

# Exported summary files as the dashboard reads them back: the window is
# stamped as a UTC wall-clock time.
ANALYTICS_EXPORT = _schema(
    "timestamp timestamp_ntz, behavior_events bigint, top_action string, top_product string, "
    "top_category string, order_events bigint, avg_order_value money, total_revenue money, "
    "orders_placed bigint, orders_delivered bigint, orders_cancelled bigint")

INVENTORY_EXPORT = _schema(
    "timestamp timestamp_ntz, order_events bigint, units_ordered bigint, units_delivered bigint, "
    "units_cancelled bigint, fulfillment_rate double, top_warehouse string, top_product string, "
    "top_category string, orders_placed bigint, orders_delivered bigint, "
    "orders_cancelled bigint")

FRAUD_EXPORT = _schema(
    "timestamp timestamp_ntz, alert_id string, rule string, severity string, user_id string, "
    "payment_id string, order_id string, amount money, detail string")

# Marketplace raw tables, loaded from CSV exports.
RAW_CUSTOMERS = _schema("customer_id string, customer_unique_id string, "
                        "customer_zip_code_prefix bigint, customer_city string, "
                        "customer_state string")
RAW_ORDERS = _schema("order_id string, customer_id string, order_status string, "
                     "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                     "order_delivered_carrier_date timestamp_ntz, "
                     "order_delivered_customer_date timestamp_ntz, "
                     "order_estimated_delivery_date timestamp_ntz")
RAW_ORDER_ITEMS = _schema("order_id string, order_item_id bigint, product_id string, "
                          "seller_id string, shipping_limit_date timestamp_ntz, price money, "
                          "freight_value money")
RAW_ORDER_PAYMENTS = _schema("order_id string, payment_sequential bigint, payment_type string, "
                             "payment_installments bigint, payment_value money")
RAW_ORDER_REVIEWS = _schema("review_id string, order_id string, review_score bigint, "
                            "review_comment_title string, review_comment_message string, "
                            "review_creation_date timestamp_ntz, "
                            "review_answer_timestamp timestamp_ntz")
RAW_PRODUCTS = _schema("product_id string, product_category_name string, "
                       "product_name_lenght bigint, product_description_lenght bigint, "
                       "product_photos_qty bigint, product_weight_g bigint, "
                       "product_length_cm bigint, product_height_cm bigint, "
                       "product_width_cm bigint")
RAW_SELLERS = _schema("seller_id string, seller_zip_code_prefix bigint, seller_city string, "
                      "seller_state string")
RAW_GEOLOCATION = _schema("geolocation_zip_code_prefix bigint, geolocation_lat double, "
                          "geolocation_lng double, geolocation_city string, "
                          "geolocation_state string")
RAW_CATEGORY_TRANSLATION = _schema("product_category_name string, "
                                   "product_category_name_english string")

MARKETPLACE_RAW = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_order_payments": RAW_ORDER_PAYMENTS,
    "raw_order_reviews": RAW_ORDER_REVIEWS,
    "raw_products": RAW_PRODUCTS,
    "raw_sellers": RAW_SELLERS,
    "raw_category_translation": RAW_CATEGORY_TRANSLATION,
}
