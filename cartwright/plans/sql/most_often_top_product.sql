-- The 10 products that led the most 1-hour analytics windows.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, top_product)::INTEGER AS rank, top_product AS product,
         count(*)::BIGINT AS windows_as_top
  FROM {{analytics_summary}} GROUP BY top_product) WHERE rank <= 10
