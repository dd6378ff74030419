-- Orders whose paid total differs from the value of their items plus freight.
WITH i AS (SELECT order_id, sum(price + freight_value) AS v FROM raw_order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS v FROM raw_order_payments GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.v, 0)::DECIMAL(18, 2) AS items_value,
       coalesce(p.v, 0)::DECIMAL(18, 2) AS paid, (coalesce(p.v, 0) - coalesce(i.v, 0))::DECIMAL(18, 2) AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
WHERE coalesce(i.v, 0) <> coalesce(p.v, 0)
