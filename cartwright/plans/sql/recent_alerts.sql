-- The three most recent alerts of each 1-hour window.
SELECT window_start, rank::INTEGER AS rank, alert_id, alert_time, rule, severity, user_id, amount FROM (
  SELECT *, to_timestamp((epoch_us(alert_time) // 3600000000) * 3600) AS window_start,
         row_number() OVER (PARTITION BY (epoch_us(alert_time) // 3600000000)
                            ORDER BY alert_time DESC, alert_id DESC, rule DESC, detail DESC) AS rank
  FROM {{fraud_alerts}}) WHERE rank <= 3
