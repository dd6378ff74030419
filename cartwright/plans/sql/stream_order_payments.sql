-- Each order with all of its payments, whatever the order in which events arrived.
WITH o AS (
  SELECT order_id, min("timestamp") FILTER (status = 'placed') AS placed_at,
         coalesce(bool_or(status = 'cancelled'), false) AS cancelled, max(order_total) AS order_total
  FROM order_events WHERE order_id IS NOT NULL GROUP BY 1),
p AS (
  SELECT order_id, count(DISTINCT payment_id) AS payments, min("timestamp") FILTER (status = 'success') AS paid_at,
         sum(amount) FILTER (status = 'success') AS paid, sum(amount) FILTER (status = 'refunded') AS refunded
  FROM (SELECT DISTINCT event_id, "timestamp", order_id, payment_id, status, amount FROM payment_events) GROUP BY 1)
SELECT order_id, placed_at, cancelled, order_total, coalesce(payments, 0) AS payments, paid_at,
       coalesce(paid, 0) AS paid, coalesce(refunded, 0) AS refunded
FROM o LEFT JOIN p USING (order_id)
