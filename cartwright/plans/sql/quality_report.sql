-- The declared data tests with their failure counts and flags.
WITH r AS (
  SELECT 'not_null_fct_analytics_event_time' AS test, count(*) FILTER (WHERE event_time IS NULL) AS failures FROM {{fct_analytics}}
  UNION ALL SELECT 'not_null_fct_fraud_alert_id', count(*) FILTER (WHERE alert_id IS NULL) FROM {{fct_fraud}}
  UNION ALL SELECT 'not_null_fct_fraud_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM {{fct_fraud}}
  UNION ALL SELECT 'not_null_fct_inventory_inventory_time', count(*) FILTER (WHERE inventory_time IS NULL) FROM {{fct_inventory}}
  UNION ALL SELECT 'not_null_dim_users_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM {{dim_users}}
  UNION ALL SELECT 'not_null_dim_products_observed_top_product', count(*) FILTER (WHERE top_product IS NULL) FROM {{dim_products_observed}}
  UNION ALL SELECT 'not_null_dim_warehouses_top_warehouse', count(*) FILTER (WHERE top_warehouse IS NULL) FROM {{dim_warehouses}}
  UNION ALL SELECT 'unique_dim_users_user_id', count(*) FROM (
    SELECT user_id FROM {{dim_users}} WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
SELECT test, failures::BIGINT AS failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM r
