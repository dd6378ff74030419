-- Items, revenue and freight per seller and purchase month over orders not canceled or unavailable.
SELECT i.seller_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS month, count(*)::BIGINT AS items,
       sum(i.price)::DECIMAL(18, 2) AS revenue, sum(i.freight_value)::DECIMAL(18, 2) AS freight
FROM raw_order_items i JOIN raw_orders o ON i.order_id = o.order_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
