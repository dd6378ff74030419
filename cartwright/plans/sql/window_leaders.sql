-- Per 1-hour window and dimension: the leading value and its count, 'none' and 0 without events.
WITH b AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, action, product_id, category, device, country FROM behavior_events
  WHERE action IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
    AND device IS NOT NULL AND country IS NOT NULL),
o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, status, warehouse_id FROM order_events
  WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND warehouse_id IS NOT NULL),
l AS (
  SELECT ts, 'action' AS dimension, action AS key FROM b
  UNION ALL SELECT ts, 'product', product_id FROM b
  UNION ALL SELECT ts, 'category', category FROM b
  UNION ALL SELECT ts, 'device', device FROM b
  UNION ALL SELECT ts, 'country', country FROM b
  UNION ALL SELECT ts, 'status', status FROM o
  UNION ALL SELECT ts, 'warehouse', warehouse_id FROM o),
k AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, dimension, key, count(*) AS n,
         min(ts) AS first_seen
  FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, dimension ORDER BY n DESC, first_seen, key) AS rk FROM k),
w AS (SELECT DISTINCT window_start FROM k),
d AS (SELECT unnest(['action', 'product', 'category', 'device', 'country', 'status', 'warehouse']) AS dimension)
SELECT w.window_start, d.dimension, coalesce(r.key, 'none') AS leader, coalesce(r.n, 0)::BIGINT AS n
FROM w CROSS JOIN d
LEFT JOIN r ON r.window_start = w.window_start AND r.dimension = d.dimension AND r.rk = 1
