-- The 10 warehouses that were busiest in the most 1-hour inventory windows.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, top_warehouse)::INTEGER AS rank, top_warehouse AS warehouse,
         count(*)::BIGINT AS times_busiest
  FROM {{inventory_summary}} GROUP BY top_warehouse) WHERE rank <= 10
