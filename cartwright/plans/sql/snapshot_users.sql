-- User history after the mid-month and month-end runs: each user valid from the first run that saw an alert.
WITH early AS (
  SELECT DISTINCT user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY alert_time DESC, rule DESC NULLS LAST,
           amount DESC NULLS LAST, detail DESC NULLS LAST, user_id DESC NULLS LAST, order_id DESC NULLS LAST) AS rk
    FROM {{fraud_alerts}} WHERE alert_time < TIMESTAMPTZ '2026-03-16 00:00:00+00')
  WHERE rk = 1 AND user_id IS NOT NULL),
u AS (
  SELECT d.user_id, CASE WHEN e.user_id IS NOT NULL THEN TIMESTAMP '2026-03-16 00:00:00' ELSE TIMESTAMP '2026-03-31 00:00:00' END AS vf
  FROM {{dim_users}} d LEFT JOIN early e USING (user_id))
SELECT user_id, md5(user_id || '|' || strftime(vf, '%Y-%m-%d %H:%M:%S')) AS scd_id, vf AS updated_at, vf AS valid_from,
       NULL::TIMESTAMP AS valid_to
FROM u
