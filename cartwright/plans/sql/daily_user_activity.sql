-- Events, views and distinct products per UTC day and user.
WITH b AS (SELECT DISTINCT * FROM behavior_events WHERE user_id IS NOT NULL)
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, user_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE action = 'view')::BIGINT AS views, count(DISTINCT product_id)::BIGINT AS products
FROM b GROUP BY ALL
