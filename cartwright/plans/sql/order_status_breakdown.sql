-- Order events per 1-hour window and exact status.
WITH o AS (SELECT DISTINCT event_id, "timestamp" AS ts, status FROM order_events WHERE status IS NOT NULL)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, status, count(*)::BIGINT AS events
FROM o GROUP BY ALL
