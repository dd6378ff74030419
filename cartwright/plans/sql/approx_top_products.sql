-- The ten most viewed products per UTC day with exact view counts (ties to the smaller product id).
WITH v AS (SELECT DISTINCT * FROM behavior_events WHERE action = 'view' AND product_id IS NOT NULL),
c AS (SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, product_id, count(*) AS views FROM v GROUP BY ALL)
SELECT day, product_id, views::BIGINT AS views FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, product_id) AS rk FROM c) WHERE rk <= 10
