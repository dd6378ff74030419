-- Delivered orders, share delivered after the estimated day, and mean days to delivery per customer state.
SELECT c.customer_state, count(*)::BIGINT AS delivered,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date + INTERVAL 1 DAY)::BIGINT AS late,
       (count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date + INTERVAL 1 DAY) / count(*))::DOUBLE AS late_share,
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0)::DOUBLE AS avg_days
FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
