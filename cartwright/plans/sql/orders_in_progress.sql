WITH spans AS (
    SELECT order_id, arg_min(coalesce(warehouse_id, 'unknown'), (epoch_us("timestamp"), event_id)) AS warehouse_id,
           min("timestamp") AS opened_at,
           min("timestamp") FILTER (WHERE status IN ('delivered', 'cancelled', 'returned')) AS closed_at
    FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min("timestamp")), max("timestamp"), INTERVAL 1 HOUR)) AS hour
    FROM order_events WHERE order_id IS NOT NULL
)
SELECT warehouse_id, hour, count(*) AS open_orders
FROM hours JOIN spans ON opened_at <= hour AND (closed_at IS NULL OR closed_at > hour)
GROUP BY ALL
