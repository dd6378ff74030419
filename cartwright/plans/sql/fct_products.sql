-- Products with their original category and the seed's English name.
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category_name_en
FROM raw_products p LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
