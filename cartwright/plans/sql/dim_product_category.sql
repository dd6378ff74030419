-- The category dimension from the translation seed.
SELECT product_category_name AS category_name_pt, product_category_name_english AS category_name_en FROM raw_category_translation
