WITH events AS (
    SELECT DISTINCT event_id, order_id, "timestamp", status FROM order_events WHERE order_id IS NOT NULL AND status IS NOT NULL
), steps AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY "timestamp", event_id) || ' > ' || status AS step FROM events
), judged AS (
    SELECT *, step NOT IN ('placed > confirmed', 'confirmed > packed', 'packed > shipped', 'shipped > delivered',
                           'delivered > returned', 'placed > cancelled', 'confirmed > cancelled') AS forbidden FROM steps
), paths AS (
    SELECT order_id, string_agg(status, ' > ' ORDER BY "timestamp", event_id) AS path,
           count(*) FILTER (WHERE forbidden) AS forbidden_steps,
           first(step ORDER BY "timestamp", event_id) FILTER (WHERE forbidden) AS first_forbidden
    FROM judged GROUP BY order_id
)
SELECT path, count(*) AS orders, any_value(forbidden_steps) AS forbidden_steps, any_value(first_forbidden) AS first_forbidden
FROM paths GROUP BY path
