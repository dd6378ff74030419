-- Distinct (leading product, leading category) pairs of the analytics and inventory facts.
SELECT top_product, top_category FROM {{fct_analytics}}
UNION
SELECT top_product, top_category FROM {{fct_inventory}}
