-- Delivered as a percentage of placed order events per busiest warehouse.
SELECT top_warehouse, (sum(orders_delivered) * 100.0 / NULLIF(sum(orders_placed), 0))::DOUBLE AS fulfillment_pct
FROM {{fct_inventory}} GROUP BY top_warehouse
