-- Placed orders, value and units per hour and category.
WITH o AS (SELECT DISTINCT * FROM order_events WHERE status = 'placed' AND order_total IS NOT NULL)
SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour_start, coalesce(category, 'unknown') AS category,
       count(*)::BIGINT AS orders, sum(order_total)::DECIMAL(18, 2) AS revenue, sum(coalesce(quantity, 1))::BIGINT AS units
FROM o GROUP BY ALL
