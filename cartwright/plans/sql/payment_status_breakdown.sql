-- Payment events per 1-hour window and exact status.
WITH p AS (SELECT DISTINCT event_id, "timestamp" AS ts, status FROM payment_events WHERE status IS NOT NULL)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, status, count(*)::BIGINT AS payments
FROM p GROUP BY ALL
