-- Alerts of each payment by the status that raised them, beside the alert that the fraud fact keeps.
WITH alerts AS (
  SELECT a.*, p.status FROM (SELECT DISTINCT event_id, payment_id, "timestamp", amount, user_id, order_id, status, account_age_days
                             FROM payment_events) p
  JOIN (SELECT DISTINCT * FROM {{fraud_alerts}}) a
    ON a.payment_id = p.payment_id AND a.alert_time = p."timestamp" AND a.amount = p.amount AND a.user_id = p.user_id
   AND a.order_id = p.order_id AND p.status IN ('initiated', 'success')),
per_payment AS (
  SELECT payment_id, count_if(status = 'initiated') AS initiated_alerts,
         max(alert_time) FILTER (status = 'initiated') AS initiated_at,
         arg_max(severity, (alert_time, rule, amount, detail, user_id, order_id)) FILTER (status = 'initiated') AS initiated_severity,
         count_if(status = 'success') AS success_alerts, max(alert_time) FILTER (status = 'success') AS success_at,
         arg_max(severity, (alert_time, rule, amount, detail, user_id, order_id)) FILTER (status = 'success') AS success_severity,
         min(alert_time) AS first_time
  FROM alerts GROUP BY 1)
SELECT p.* EXCLUDE (first_time), f.alert_time AT TIME ZONE 'UTC' AS fact_time, f.severity AS fact_severity,
       first_time < f.alert_time AT TIME ZONE 'UTC' AS replaced
FROM per_payment p LEFT JOIN {{fct_fraud}} f USING (payment_id)
