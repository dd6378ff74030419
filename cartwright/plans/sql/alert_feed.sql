-- The alert feed, newest first, with display time, severity marker and formatted amount.
SELECT row_number() OVER (ORDER BY alert_time DESC, alert_id, rule, detail, user_id, amount)::INTEGER AS rank,
       strftime(alert_time AT TIME ZONE 'UTC', '%H:%M:%S') AS time,
       CASE severity WHEN 'HIGH' THEN '🔴' WHEN 'MEDIUM' THEN '🟠' WHEN 'LOW' THEN '🟡' ELSE '⚪' END || ' ' || severity AS severity,
       rule, user_id AS "user", 'Rs.' || format('{:,}', round_even(amount, 0)::HUGEINT) AS amount
FROM {{fraud_alerts}}
