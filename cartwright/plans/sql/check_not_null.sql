-- Rows failing the declared not-null tests, values joined by '|' with NULL as empty.
SELECT 'fct_analytics' AS model, 'event_time' AS "column", concat_ws('|', coalesce(event_time::VARCHAR, ''), coalesce(behavior_events::VARCHAR, '')) AS row_text
FROM {{fct_analytics}} WHERE event_time IS NULL
UNION ALL SELECT 'fct_fraud', 'alert_id', alert_id FROM {{fct_fraud}} WHERE alert_id IS NULL
UNION ALL SELECT 'fct_fraud', 'user_id', concat_ws('|', coalesce(alert_id, ''), coalesce(alert_time::VARCHAR, ''), coalesce(rule, ''),
       coalesce(severity, ''), '', coalesce(payment_id, ''), coalesce(order_id, ''), coalesce(amount::VARCHAR, ''), coalesce(detail, ''))
  FROM {{fct_fraud}} WHERE user_id IS NULL
UNION ALL SELECT 'fct_inventory', 'inventory_time', '' FROM {{fct_inventory}} WHERE inventory_time IS NULL
UNION ALL SELECT 'dim_users', 'user_id', '' FROM {{dim_users}} WHERE user_id IS NULL
UNION ALL SELECT 'dim_products_observed', 'top_product', '|' || coalesce(top_category, '') FROM {{dim_products_observed}} WHERE top_product IS NULL
UNION ALL SELECT 'dim_warehouses', 'top_warehouse', '' FROM {{dim_warehouses}} WHERE top_warehouse IS NULL
