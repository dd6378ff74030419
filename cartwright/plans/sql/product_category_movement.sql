-- Order events and units per 1-hour window for each product and category, all statuses.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, product_id, category, quantity FROM order_events
  WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND warehouse_id IS NOT NULL),
l AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, 'product' AS dimension, product_id AS key, quantity FROM o
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), 'category', category, quantity FROM o)
SELECT window_start, dimension, key, count(*)::BIGINT AS events, sum(quantity)::BIGINT AS units FROM l GROUP BY ALL
