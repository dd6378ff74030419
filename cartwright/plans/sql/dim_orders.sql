-- The order dimension.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date FROM raw_orders
