-- Users with two or more failed payments within (t - 30 minutes, t], by brute force over pairs of a user's failures.
WITH f AS (SELECT DISTINCT event_id, user_id, "timestamp" AS ts FROM payment_events WHERE status = 'failed' AND user_id IS NOT NULL),
c AS (
  SELECT e.user_id, e.event_id, e.ts, count(*) AS n FROM f e JOIN f g
    ON g.user_id = e.user_id AND g.ts <= e.ts AND g.ts > e.ts - INTERVAL 30 MINUTE
  GROUP BY e.user_id, e.event_id, e.ts)
SELECT user_id, min(ts) FILTER (WHERE n >= 2) AS flagged_at, count(*)::BIGINT AS failed_payments
FROM c GROUP BY user_id HAVING count(*) FILTER (WHERE n >= 2) > 0
