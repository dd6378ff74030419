-- Placed orders by device and country of the user's last browsing event at or before the order.
WITH placed AS (SELECT DISTINCT event_id, "timestamp", user_id, order_total FROM order_events WHERE status = 'placed'),
touched AS (
  SELECT p.event_id, p.order_total, max_by({'device': b.device, 'country': b.country}, (b."timestamp", b.event_id)) AS touch,
         count(b.event_id) AS touches
  FROM placed p LEFT JOIN behavior_events b ON b.user_id = p.user_id AND b."timestamp" <= p."timestamp" GROUP BY 1, 2)
SELECT CASE WHEN touches = 0 THEN 'none' ELSE coalesce(touch.device, 'unknown') END AS device,
       CASE WHEN touches = 0 THEN 'none' ELSE coalesce(touch.country, 'unknown') END AS country,
       count(*) AS orders, coalesce(sum(order_total), 0) AS revenue
FROM touched GROUP BY 1, 2
