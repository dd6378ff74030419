-- The two main fraud rules plus a LOW alert for every distinct failed payment event.
SELECT * FROM {{fraud_alerts}}
UNION ALL
SELECT 'alert-' || payment_id, "timestamp", 'failed_payment', 'LOW', user_id, payment_id, order_id, amount,
       'payment failed via ' || coalesce(payment_method, 'unknown')
FROM (SELECT DISTINCT * FROM payment_events WHERE status = 'failed' AND payment_id IS NOT NULL)
