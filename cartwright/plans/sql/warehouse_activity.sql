-- Order events per 1-hour window and warehouse, all statuses.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, warehouse_id FROM order_events
  WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND warehouse_id IS NOT NULL)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, warehouse_id, count(*)::BIGINT AS events
FROM o GROUP BY ALL
