-- The analytics fact after both runs: every 1-hour summary row keyed on its window end as UTC wall clock.
SELECT (window_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS event_time, behavior_events, top_action, top_product,
       top_category, order_events, avg_order_value, total_revenue, orders_placed, orders_delivered, orders_cancelled
FROM {{analytics_summary}}
