-- Distinct busiest-warehouse values of the inventory fact.
SELECT DISTINCT top_warehouse FROM {{fct_inventory}}
