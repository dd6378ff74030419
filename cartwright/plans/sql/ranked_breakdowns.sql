-- Per 1-hour window: full rankings of actions, devices, order statuses, payment statuses and warehouses.
WITH b AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, action, device FROM behavior_events
  WHERE action IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
    AND device IS NOT NULL AND country IS NOT NULL),
o AS (SELECT DISTINCT * FROM order_events),
p AS (SELECT DISTINCT event_id, "timestamp" AS ts, status FROM payment_events WHERE status IS NOT NULL),
l AS (
  SELECT ts, 'action' AS breakdown, action AS key FROM b
  UNION ALL SELECT ts, 'device', device FROM b
  UNION ALL SELECT "timestamp", 'order_status', status FROM o WHERE status IS NOT NULL
  UNION ALL SELECT ts, 'payment_status', status FROM p
  UNION ALL SELECT "timestamp", 'warehouse', warehouse_id FROM o
    WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
      AND category IS NOT NULL AND warehouse_id IS NOT NULL),
k AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, breakdown, key, count(*) AS n,
         min(ts) AS first_seen
  FROM l GROUP BY ALL)
SELECT window_start, breakdown,
       row_number() OVER (PARTITION BY window_start, breakdown ORDER BY n DESC, first_seen, key)::INTEGER AS rank,
       key, n::BIGINT AS n
FROM k
