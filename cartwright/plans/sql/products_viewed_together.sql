-- The ten products most often viewed in the same sessions as each product.
WITH views AS (
  SELECT DISTINCT session_id, product_id FROM behavior_events
  WHERE action = 'view' AND session_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
  FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS INT) AS rank FROM pairs)
SELECT product_id, rank, other_product_id, sessions,
       sessions / (SELECT count(*) FROM views v WHERE v.product_id = r.product_id) AS share
FROM ranked r WHERE rank <= 10
