-- Per 1-hour window: units, half-even fulfilment rate, busiest warehouse, leading product and category by units, status counts.
WITH o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, coalesce(status, '') AS status, coalesce(quantity, 1) AS quantity,
         coalesce(product_id, 'unknown') AS product, coalesce(category, 'unknown') AS category,
         coalesce(warehouse_id, 'unknown') AS warehouse
  FROM order_events),
ow AS (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS w FROM o),
l AS (
  SELECT w, ts, 'warehouse' AS dim, warehouse AS key, quantity FROM ow
  UNION ALL SELECT w, ts, 'product', product, quantity FROM ow
  UNION ALL SELECT w, ts, 'category', category, quantity FROM ow),
k AS (SELECT w, dim, key, count(*) AS n, sum(quantity) AS units, min(ts) AS first_seen FROM l GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY w, dim ORDER BY CASE WHEN dim = 'warehouse' THEN n ELSE units END DESC,
                                                      first_seen, key) AS rk
  FROM k),
leaders AS (
  SELECT w, max(key) FILTER (WHERE dim = 'warehouse' AND rk = 1) AS top_warehouse,
         max(key) FILTER (WHERE dim = 'product' AND rk = 1) AS top_product,
         max(key) FILTER (WHERE dim = 'category' AND rk = 1) AS top_category
  FROM r GROUP BY w),
t AS (
  SELECT w, count(*) AS order_events,
         CAST(coalesce(sum(quantity) FILTER (WHERE status = 'placed'), 0) AS HUGEINT) AS units_ordered,
         CAST(coalesce(sum(quantity) FILTER (WHERE status = 'delivered'), 0) AS HUGEINT) AS units_delivered,
         coalesce(sum(quantity) FILTER (WHERE status = 'cancelled'), 0) AS units_cancelled,
         count(*) FILTER (WHERE status = 'placed') AS orders_placed,
         count(*) FILTER (WHERE status = 'delivered') AS orders_delivered,
         count(*) FILTER (WHERE status = 'cancelled') AS orders_cancelled
  FROM ow GROUP BY w),
q AS (
  SELECT *, CASE WHEN units_ordered > 0 THEN (units_delivered * 1000) // units_ordered END AS qq,
         CASE WHEN units_ordered > 0 THEN (units_delivered * 1000) % units_ordered END AS rr
  FROM t)
SELECT q.w AS window_start, order_events::BIGINT AS order_events, units_ordered::BIGINT AS units_ordered,
       units_delivered::BIGINT AS units_delivered, units_cancelled::BIGINT AS units_cancelled,
       CASE WHEN units_ordered = 0 THEN 0.0
            ELSE (qq + CASE WHEN 2 * rr > units_ordered THEN 1 WHEN 2 * rr = units_ordered AND qq % 2 <> 0 THEN 1 ELSE 0 END) / 10.0
       END::DOUBLE AS fulfillment_rate,
       top_warehouse, top_product, top_category,
       orders_placed::BIGINT AS orders_placed, orders_delivered::BIGINT AS orders_delivered,
       orders_cancelled::BIGINT AS orders_cancelled
FROM q JOIN leaders USING (w)
