-- Lenient mode: one row per order event with the exporter's defaults for absent fields.
SELECT DISTINCT event_id, "timestamp", coalesce(order_id, 'unknown') AS order_id, coalesce(user_id, 'unknown') AS user_id,
       coalesce(product_id, 'unknown') AS product_id, coalesce(category, 'unknown') AS category,
       coalesce(quantity, 1) AS quantity, unit_price, coalesce(order_total, 0)::DECIMAL(18, 2) AS order_total,
       coalesce(status, 'unknown') AS status, coalesce(warehouse_id, 'unknown') AS warehouse_id
FROM order_events
