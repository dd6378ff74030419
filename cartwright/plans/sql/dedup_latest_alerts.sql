-- Newest alert row per alert id; ties to the greatest rule, amount, detail, user, order.
SELECT alert_id, alert_time, rule, severity, user_id, payment_id, order_id, amount, detail FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY alert_time DESC, rule DESC NULLS LAST,
         amount DESC NULLS LAST, detail DESC NULLS LAST, user_id DESC NULLS LAST, order_id DESC NULLS LAST) AS rk
  FROM {{fraud_alerts}}) WHERE rk = 1
