-- Per 1-hour window: top 5 products and top 3 categories by units over fully populated order events.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, product_id, category, quantity FROM order_events
  WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND warehouse_id IS NOT NULL),
l AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, ts, 'product' AS dimension, product_id AS key, quantity FROM o
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), ts, 'category', category, quantity FROM o),
k AS (SELECT window_start, dimension, key, sum(quantity) AS units, min(ts) AS first_seen FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, dimension ORDER BY units DESC, first_seen, key) AS rank FROM k)
SELECT window_start, dimension, rank::INTEGER AS rank, key, units::BIGINT AS units FROM r
WHERE rank <= CASE WHEN dimension = 'product' THEN 5 ELSE 3 END
