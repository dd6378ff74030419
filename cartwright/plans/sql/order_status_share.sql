-- Placed, delivered and cancelled order events and their share of the three.
WITH o AS (SELECT DISTINCT event_id, status FROM order_events WHERE status IN ('placed', 'delivered', 'cancelled')),
s AS (SELECT unnest(['placed', 'delivered', 'cancelled']) AS status),
c AS (SELECT s.status, count(o.event_id)::BIGINT AS orders FROM s LEFT JOIN o USING (status) GROUP BY s.status)
SELECT status, orders, CASE WHEN sum(orders) OVER () = 0 THEN NULL ELSE orders * 100.0 / sum(orders) OVER () END::DOUBLE AS share
FROM c
