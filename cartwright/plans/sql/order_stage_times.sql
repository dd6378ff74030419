-- Time from one status to the next, by the warehouse of the second; orders out of sequence are only counted.
WITH reached AS (
  SELECT order_id, status, "timestamp" AS at, warehouse_id FROM order_events
  WHERE order_id IS NOT NULL AND status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY "timestamp", event_id) = 1),
steps AS (
  SELECT coalesce(b.warehouse_id, 'unknown') AS warehouse_id, b.status AS stage,
         (epoch_us(b.at) - epoch_us(a.at)) / 3600000000 AS hours
  FROM reached a JOIN reached b USING (order_id)
  WHERE (a.status, b.status) IN (('placed', 'confirmed'), ('confirmed', 'packed'), ('packed', 'shipped'), ('shipped', 'delivered')))
SELECT warehouse_id, stage, count(*) AS orders, count_if(hours < 0) AS out_of_order,
       avg(hours) FILTER (hours >= 0) AS mean_hours, quantile_disc(hours, 0.95) FILTER (hours >= 0) AS p95_hours
FROM steps GROUP BY 1, 2
