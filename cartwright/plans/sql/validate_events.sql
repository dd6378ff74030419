-- Strict mode: events a consumer group rejects, with the first missing required field.
WITH b AS (SELECT DISTINCT * FROM behavior_events),
o AS (SELECT DISTINCT * FROM order_events),
p AS (SELECT DISTINCT * FROM payment_events),
checks AS (
  SELECT 'analytics' AS consumer_group, 'behavior_events' AS source_table, event_id,
         CASE WHEN action IS NULL THEN 'missing action' WHEN product_id IS NULL THEN 'missing product_id'
              WHEN category IS NULL THEN 'missing category' WHEN device IS NULL THEN 'missing device'
              WHEN country IS NULL THEN 'missing country' END AS reason FROM b
  UNION ALL
  SELECT 'analytics', 'order_events', event_id,
         CASE WHEN status IS NULL THEN 'missing status' WHEN order_total IS NULL THEN 'missing order_total' END FROM o
  UNION ALL
  SELECT 'inventory', 'order_events', event_id,
         CASE WHEN status IS NULL THEN 'missing status' WHEN quantity IS NULL THEN 'missing quantity'
              WHEN product_id IS NULL THEN 'missing product_id' WHEN category IS NULL THEN 'missing category'
              WHEN warehouse_id IS NULL THEN 'missing warehouse_id' END FROM o
  UNION ALL
  SELECT 'fraud', 'payment_events', event_id,
         CASE WHEN status IS NULL THEN 'missing status'
              WHEN status IN ('initiated', 'success') THEN
                CASE WHEN amount IS NULL THEN 'missing amount' WHEN account_age_days IS NULL THEN 'missing account_age_days'
                     WHEN user_id IS NULL THEN 'missing user_id' WHEN payment_id IS NULL THEN 'missing payment_id'
                     WHEN order_id IS NULL THEN 'missing order_id' END END FROM p
  UNION ALL
  SELECT 'fraud', 'order_events', event_id, CASE WHEN status IS NULL THEN 'missing status' END FROM o)
SELECT * FROM checks WHERE reason IS NOT NULL
