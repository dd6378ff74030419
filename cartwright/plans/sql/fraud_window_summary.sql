-- The fraud monitor's report per 1-hour window.
WITH p AS (
  SELECT DISTINCT * FROM payment_events
  WHERE status IS NOT NULL AND (status NOT IN ('initiated', 'success') OR (amount IS NOT NULL AND account_age_days IS NOT NULL
        AND user_id IS NOT NULL AND payment_id IS NOT NULL AND order_id IS NOT NULL))),
o AS (SELECT DISTINCT * FROM order_events WHERE status IS NOT NULL),
u AS (
  SELECT "timestamp" AS ts, 1 AS payments, (status = 'failed')::INT AS failed_payments, 0 AS alerts, 0 AS order_events, 0 AS cancelled_orders FROM p
  UNION ALL SELECT alert_time, 0, 0, 1, 0, 0 FROM {{fraud_alerts}}
  UNION ALL SELECT "timestamp", 0, 0, 0, 1, (status = 'cancelled')::INT FROM o)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start,
       sum(payments)::BIGINT AS payments, sum(failed_payments)::BIGINT AS failed_payments, sum(alerts)::BIGINT AS alerts,
       sum(order_events)::BIGINT AS order_events, sum(cancelled_orders)::BIGINT AS cancelled_orders
FROM u GROUP BY 1
