-- Chart data: revenue, mean order value and behaviour events per analytics window, fulfilment rate per inventory window.
WITH a AS (SELECT * FROM {{analytics_summary}})
SELECT window_start, 'total_revenue' AS metric, total_revenue::DOUBLE AS value FROM a
UNION ALL SELECT window_start, 'avg_order_value', avg_order_value::DOUBLE FROM a
UNION ALL SELECT window_start, 'behavior_events', behavior_events::DOUBLE FROM a
UNION ALL SELECT window_start, 'fulfillment_rate', fulfillment_rate::DOUBLE FROM {{inventory_summary}}
