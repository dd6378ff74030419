-- Attempts, outcomes, paid value and youngest account age per user.
WITH p AS (SELECT DISTINCT * FROM payment_events WHERE user_id IS NOT NULL)
SELECT user_id, count(*) FILTER (WHERE status = 'initiated')::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'success')::BIGINT AS successes,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failures,
       count(*) FILTER (WHERE status = 'refunded')::BIGINT AS refunds,
       coalesce(sum(amount) FILTER (WHERE status = 'success'), 0)::DECIMAL(18, 2) AS paid,
       min(account_age_days) AS min_account_age
FROM p GROUP BY user_id
