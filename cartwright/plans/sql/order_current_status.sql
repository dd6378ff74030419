-- Latest status per order, its time, number of status events and first placed time.
WITH o AS (SELECT DISTINCT * FROM order_events WHERE order_id IS NOT NULL AND status IS NOT NULL)
SELECT order_id, arg_max(status, ("timestamp", event_id)) AS status, max("timestamp") AS status_time,
       count(*)::BIGINT AS events, min("timestamp") FILTER (WHERE status = 'placed') AS placed_at
FROM o GROUP BY order_id
