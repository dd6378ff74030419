-- Distinct payment events whose order never appears in the order stream.
SELECT DISTINCT event_id, "timestamp", payment_id, order_id, user_id, amount, status FROM payment_events p
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_events o WHERE o.order_id = p.order_id)
