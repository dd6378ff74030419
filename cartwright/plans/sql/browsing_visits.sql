WITH events AS (
    SELECT DISTINCT event_id, user_id, "timestamp", session_id FROM behavior_events WHERE user_id IS NOT NULL
), starts AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") > INTERVAL 30 MINUTE, true) AS starts
    FROM events
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS visit FROM starts
), seen AS (
    SELECT *, min(visit) OVER (PARTITION BY user_id, session_id) AS first_visit FROM numbered
)
SELECT user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS events,
       count(DISTINCT session_id) AS sessions, bool_or(session_id IS NOT NULL AND first_visit < visit) AS resumed
FROM seen GROUP BY user_id, visit
