-- Headline figures: totals of the analytics summary, alert counts, mean fulfilment rate over a gap-free run of windows.
WITH a AS (SELECT * FROM {{analytics_summary}}),
i AS (SELECT * FROM {{inventory_summary}}),
f AS (SELECT * FROM {{fraud_alerts}})
SELECT (SELECT coalesce(sum(behavior_events), 0) FROM a)::BIGINT AS behavior_events,
       (SELECT coalesce(sum(total_revenue), 0) FROM a)::DECIMAL(18, 2) AS total_revenue,
       (SELECT coalesce(sum(order_events), 0) FROM a)::BIGINT AS order_events,
       (SELECT count(*) FROM f)::BIGINT AS alerts,
       (SELECT count(*) FILTER (WHERE severity = 'HIGH') FROM f)::BIGINT AS high_alerts,
       (SELECT sum(fulfillment_rate) / ((epoch(max(window_start)) - epoch(min(window_start))) / 3600 + 1) FROM i)::DOUBLE AS avg_fulfillment_rate
