-- Row counts of the marketplace relations after one build.
SELECT 'src_customers' AS relation, count(*)::BIGINT AS rows FROM raw_customers
UNION ALL SELECT 'src_orders', count(*) FROM raw_orders
UNION ALL SELECT 'src_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'src_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'src_reviews', count(*) FROM raw_order_reviews
UNION ALL SELECT 'src_products', count(*) FROM raw_products
UNION ALL SELECT 'src_sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'src_category_translation', count(*) FROM raw_category_translation
UNION ALL SELECT 'dim_customers', count(*) FROM {{dim_customers}}
UNION ALL SELECT 'dim_orders', count(*) FROM {{dim_orders}}
UNION ALL SELECT 'dim_sellers', count(*) FROM {{dim_sellers}}
UNION ALL SELECT 'dim_product_category', count(*) FROM {{dim_product_category}}
UNION ALL SELECT 'dim_products_translated', count(*) FROM {{dim_products_translated}}
UNION ALL SELECT 'fct_payments', count(*) FROM {{fct_payments}}
UNION ALL SELECT 'fct_reviews', count(*) FROM {{fct_reviews}}
UNION ALL SELECT 'fct_orders', count(*) FROM {{fct_orders}}
UNION ALL SELECT 'fct_products', count(*) FROM {{fct_products}}
UNION ALL SELECT 'snap_reviews', count(DISTINCT review_id) FROM raw_order_reviews
