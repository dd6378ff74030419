-- Behaviour events per 1-hour window: in total and per action, product, category, device, country.
WITH b AS (
  SELECT DISTINCT event_id, "timestamp" AS ts, action, product_id, category, device, country
  FROM behavior_events
  WHERE action IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
    AND device IS NOT NULL AND country IS NOT NULL),
l AS (
  SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, 'all' AS dimension, 'all' AS key FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), 'action', action FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), 'product', product_id FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), 'category', category FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), 'device', device FROM b
  UNION ALL SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600), 'country', country FROM b)
SELECT window_start, dimension, key, count(*)::BIGINT AS events FROM l GROUP BY ALL
