-- Window revenue credited to each window's top product, ranked.
SELECT row_number() OVER (ORDER BY sum(total_revenue) DESC, top_product)::INTEGER AS rank, top_product,
       sum(total_revenue)::DECIMAL(18, 2) AS revenue
FROM {{fct_analytics}} GROUP BY top_product
