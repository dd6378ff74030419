-- The analytics row of the window holding the latest behaviour or order event.
SELECT * FROM {{analytics_summary}}
WHERE window_start = (SELECT to_timestamp((epoch_us(max(ts)) // 3600000000) * 3600) FROM (
  SELECT "timestamp" AS ts FROM behavior_events UNION ALL SELECT "timestamp" FROM order_events))
