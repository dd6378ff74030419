-- Full-load summary rows newer than the newest row of a target built from events before 2026-03-16.
WITH mark AS (
  SELECT to_timestamp((epoch_us(max(ts)) // 3600000000) * 3600) AS m FROM (
    SELECT "timestamp" AS ts FROM behavior_events UNION ALL SELECT "timestamp" FROM order_events)
  WHERE ts < TIMESTAMPTZ '2026-03-16 00:00:00+00')
SELECT * FROM {{analytics_summary}} WHERE (SELECT m FROM mark) IS NULL OR window_start > (SELECT m FROM mark)
