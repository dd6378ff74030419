-- The fraud fact after both runs: the newest row of every alert id, time as UTC wall clock.
SELECT alert_id, alert_time AT TIME ZONE 'UTC' AS alert_time, rule, severity, user_id, payment_id, order_id, amount, detail
FROM {{dedup_latest_alerts}}
