WITH initiated AS (
    SELECT payment_id, "timestamp" AS initiated_at, order_id, user_id, amount FROM payment_events
    WHERE status = 'initiated' AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY "timestamp", event_id) = 1
), outcomes AS (
    SELECT payment_id, min("timestamp") AS settled_at FROM payment_events WHERE status IN ('success', 'failed') GROUP BY payment_id
)
SELECT payment_id, initiated_at, order_id, user_id, amount, settled_at
FROM initiated LEFT JOIN outcomes USING (payment_id)
WHERE initiated_at + INTERVAL 30 MINUTE <= (SELECT max("timestamp") FROM payment_events)
  AND (settled_at IS NULL OR settled_at > initiated_at + INTERVAL 30 MINUTE)
