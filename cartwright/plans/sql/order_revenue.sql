-- Order events, exact revenue and half-even mean order value per 1-hour window, all statuses.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, order_total FROM order_events
  WHERE status IS NOT NULL AND order_total IS NOT NULL),
a AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, count(*) AS n,
         CAST(sum(order_total) * 100 AS HUGEINT) AS cents
  FROM o GROUP BY 1),
m AS (SELECT *, ((cents % n) + n) % n AS r FROM a),
q AS (SELECT *, (cents - r) // n AS qq FROM m)
SELECT window_start, n::BIGINT AS order_events, CAST(cents * 0.01 AS DECIMAL(18, 2)) AS total_revenue,
       CAST(CAST(qq + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r = n AND qq % 2 <> 0 THEN 1 ELSE 0 END
                 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS avg_order_value
FROM q
