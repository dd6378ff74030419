-- Orders with no payment row.
SELECT order_id, order_status, order_purchase_timestamp FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_payments p WHERE p.order_id = o.order_id)
