-- One alert per distinct initiated or success payment event flagged by the first matching rule.
WITH p AS (
  SELECT DISTINCT * FROM payment_events
  WHERE status IN ('initiated', 'success') AND amount IS NOT NULL AND account_age_days IS NOT NULL
    AND user_id IS NOT NULL AND payment_id IS NOT NULL AND order_id IS NOT NULL),
r AS (
  SELECT *, CASE WHEN amount > 50000 AND account_age_days < 7 THEN 'H'
                 WHEN amount > 200000 THEN 'M' END AS hit
  FROM p)
SELECT 'alert-' || payment_id AS alert_id, "timestamp" AS alert_time,
       CASE hit WHEN 'H' THEN 'new_account_large_payment' ELSE 'very_large_payment' END AS rule,
       CASE hit WHEN 'H' THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       user_id, payment_id, order_id, amount,
       CASE hit WHEN 'H' THEN 'account age=' || account_age_days || ' days, amount=Rs.' || format('{:,}', round_even(amount, 0)::HUGEINT)
                ELSE 'amount=Rs.' || format('{:,}', round_even(amount, 0)::HUGEINT) || ' exceeds threshold' END AS detail
FROM r WHERE hit IS NOT NULL
