-- Per session: span, events, funnel step counts and conversion after the first view.
WITH b AS (SELECT DISTINCT * FROM behavior_events WHERE session_id IS NOT NULL)
SELECT session_id, min(user_id) AS user_id, min("timestamp") AS first_event, max("timestamp") AS last_event,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE action = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE action = 'search')::BIGINT AS searches,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS carts,
       count(*) FILTER (WHERE action = 'wishlist')::BIGINT AS wishlists,
       coalesce(max("timestamp") FILTER (WHERE action = 'add_to_cart') >= min("timestamp") FILTER (WHERE action = 'view'), false) AS converted
FROM b GROUP BY session_id
