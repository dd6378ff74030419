-- The inventory fact after both runs: every 1-hour inventory row keyed on its window end as UTC wall clock.
SELECT (window_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS inventory_time, order_events, units_ordered,
       units_delivered, units_cancelled, fulfillment_rate, top_warehouse, top_product, top_category,
       orders_placed, orders_delivered, orders_cancelled
FROM {{inventory_summary}}
