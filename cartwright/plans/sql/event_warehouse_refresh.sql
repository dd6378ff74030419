-- Row counts of the event warehouse relations after both runs.
SELECT 'fct_analytics' AS relation, count(*)::BIGINT AS rows FROM {{fct_analytics}}
UNION ALL SELECT 'fct_fraud', count(*) FROM {{fct_fraud}}
UNION ALL SELECT 'fct_inventory', count(*) FROM {{fct_inventory}}
UNION ALL SELECT 'dim_users', count(*) FROM {{dim_users}}
UNION ALL SELECT 'dim_warehouses', count(*) FROM {{dim_warehouses}}
UNION ALL SELECT 'dim_products_observed', count(*) FROM {{dim_products_observed}}
UNION ALL SELECT 'snapshot_users', count(*) FROM {{snapshot_users}}
