-- 100 x delivered / ordered units per 1-hour window, half-even to one place, 0 without ordered units.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, status, quantity FROM order_events
  WHERE status IS NOT NULL AND quantity IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND warehouse_id IS NOT NULL),
a AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start,
         CAST(coalesce(sum(quantity) FILTER (WHERE status = 'placed'), 0) AS HUGEINT) AS ordered,
         CAST(coalesce(sum(quantity) FILTER (WHERE status = 'delivered'), 0) AS HUGEINT) * 1000 AS a
  FROM o GROUP BY 1),
q AS (SELECT *, CASE WHEN ordered > 0 THEN a // ordered END AS qq, CASE WHEN ordered > 0 THEN a % ordered END AS r FROM a)
SELECT window_start,
       CASE WHEN ordered = 0 THEN 0.0
            ELSE (qq + CASE WHEN 2 * r > ordered THEN 1 WHEN 2 * r = ordered AND qq % 2 <> 0 THEN 1 ELSE 0 END) / 10.0
       END::DOUBLE AS fulfillment_rate
FROM q
