-- Orders left-joined to their payments: one row per payment, unpaid orders with a NULL value.
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, p.payment_value
FROM raw_orders o LEFT JOIN raw_order_payments p ON o.order_id = p.order_id
