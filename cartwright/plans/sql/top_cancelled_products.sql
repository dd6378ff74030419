-- The five window-leading products credited with the most cancelled orders.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sum(orders_cancelled) DESC, top_product)::INTEGER AS rank, top_product,
         sum(orders_cancelled)::BIGINT AS total_cancelled
  FROM {{fct_inventory}} GROUP BY top_product) WHERE rank <= 5
