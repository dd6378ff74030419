-- Per 1-hour window: behaviour count, leaders, order count, revenue, mean order value, status counts.
WITH b AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, coalesce(action, 'unknown') AS action,
         coalesce(product_id, 'unknown') AS product, coalesce(category, 'unknown') AS category
  FROM behavior_events),
o AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, coalesce(status, 'unknown') AS status,
         coalesce(order_total, 0) AS total
  FROM order_events),
bl AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS w, ts, 'action' AS dim, action AS key FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), ts, 'product', product FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), ts, 'category', category FROM b),
bk AS (SELECT w, dim, key, count(*) AS n, min(ts) AS first_seen FROM bl GROUP BY w, dim, key),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w, dim ORDER BY n DESC, first_seen, key) AS rk FROM bk),
bw AS (
  SELECT w,
         sum(n) FILTER (WHERE dim = 'action') AS behavior_events,
         max(key) FILTER (WHERE dim = 'action' AND rk = 1) AS top_action,
         max(key) FILTER (WHERE dim = 'product' AND rk = 1) AS top_product,
         max(key) FILTER (WHERE dim = 'category' AND rk = 1) AS top_category
  FROM ranked GROUP BY w),
ow AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS w, count(*) AS order_events,
         sum(total) AS revenue,
         count(*) FILTER (WHERE status = 'placed') AS orders_placed,
         count(*) FILTER (WHERE status = 'delivered') AS orders_delivered,
         count(*) FILTER (WHERE status = 'cancelled') AS orders_cancelled
  FROM o GROUP BY 1),
j AS (
  SELECT coalesce(bw.w, ow.w) AS window_start,
         coalesce(bw.behavior_events, 0)::BIGINT AS behavior_events,
         coalesce(bw.top_action, 'none') AS top_action,
         coalesce(bw.top_product, 'none') AS top_product,
         coalesce(bw.top_category, 'none') AS top_category,
         coalesce(ow.order_events, 0)::BIGINT AS order_events,
         CAST(coalesce(ow.revenue, 0) * 100 AS HUGEINT) AS cents,
         coalesce(ow.orders_placed, 0)::BIGINT AS orders_placed,
         coalesce(ow.orders_delivered, 0)::BIGINT AS orders_delivered,
         coalesce(ow.orders_cancelled, 0)::BIGINT AS orders_cancelled
  FROM bw FULL OUTER JOIN ow ON bw.w = ow.w),
m AS (
  SELECT *, ((cents % greatest(order_events, 1)) + greatest(order_events, 1)) % greatest(order_events, 1) AS r,
         greatest(order_events, 1) AS d
  FROM j),
q AS (SELECT *, (cents - r) // d AS qq FROM m)
SELECT window_start, behavior_events, top_action, top_product, top_category, order_events,
       CAST(CASE WHEN order_events = 0 THEN 0
                 ELSE CAST(qq + CASE WHEN 2 * r > d THEN 1 WHEN 2 * r = d AND qq % 2 <> 0 THEN 1 ELSE 0 END
                           AS DECIMAL(38, 0)) * 0.01 END AS DECIMAL(18, 2)) AS avg_order_value,
       CAST(cents * 0.01 AS DECIMAL(18, 2)) AS total_revenue,
       orders_placed, orders_delivered, orders_cancelled
FROM q
