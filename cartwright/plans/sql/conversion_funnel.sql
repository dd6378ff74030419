-- Per product: users who viewed it, and those of them with a later cart event or placed order.
WITH viewed AS (
  SELECT product_id, user_id, min("timestamp") AS at FROM behavior_events
  WHERE action = 'view' AND product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT *, EXISTS (SELECT 1 FROM behavior_events b WHERE b.action = 'add_to_cart' AND b.product_id = v.product_id
                    AND b.user_id = v.user_id AND b."timestamp" >= v.at) AS carted,
         EXISTS (SELECT 1 FROM order_events o WHERE o.status = 'placed' AND o.product_id = v.product_id
                 AND o.user_id = v.user_id AND o."timestamp" >= v.at) AS bought
  FROM viewed v)
SELECT product_id, count(*) AS viewers, count_if(carted) AS carters, count_if(bought) AS buyers,
       count_if(carted) / count(*) AS cart_rate, count_if(bought) / count(*) AS buy_rate
FROM steps GROUP BY 1
