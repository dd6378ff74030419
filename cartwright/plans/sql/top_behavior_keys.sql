-- Per 1-hour window: top 5 products, top 3 categories and top 3 countries by behaviour events.
WITH b AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, product_id, category, country FROM behavior_events
  WHERE action IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
    AND device IS NOT NULL AND country IS NOT NULL),
l AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, ts, 'product' AS dimension, product_id AS key FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), ts, 'category', category FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), ts, 'country', country FROM b),
k AS (SELECT window_start, dimension, key, count(*) AS events, min(ts) AS first_seen FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, dimension ORDER BY events DESC, first_seen, key) AS rank FROM k)
SELECT window_start, dimension, rank::INTEGER AS rank, key, events::BIGINT AS events FROM r
WHERE rank <= CASE WHEN dimension = 'product' THEN 5 ELSE 3 END
