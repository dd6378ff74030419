-- The first 20 rows of the category translation lookup by name.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY product_category_name)::INTEGER AS rank, product_category_name, product_category_name_english
  FROM raw_category_translation) WHERE rank <= 20
