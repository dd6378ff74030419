-- Units ordered (placed), delivered and cancelled per 1-hour window over fully populated order events.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, status, quantity FROM order_events
  WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND warehouse_id IS NOT NULL)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, count(*)::BIGINT AS order_events,
       coalesce(sum(quantity) FILTER (WHERE status = 'placed'), 0)::BIGINT AS units_ordered,
       coalesce(sum(quantity) FILTER (WHERE status = 'delivered'), 0)::BIGINT AS units_delivered,
       coalesce(sum(quantity) FILTER (WHERE status = 'cancelled'), 0)::BIGINT AS units_cancelled
FROM o GROUP BY 1
