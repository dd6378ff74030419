-- People with at least two distinct orders.
SELECT c.customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS orders, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase
FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2
