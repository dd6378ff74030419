-- Mean review score and review count per English category; a review counts once per distinct category of its order.
WITH cats AS (
  SELECT DISTINCT i.order_id, coalesce(t.product_category_name_english, 'unknown') AS category
  FROM raw_order_items i LEFT JOIN raw_products p ON i.product_id = p.product_id
  LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name)
SELECT category, count(*)::BIGINT AS reviews, avg(r.review_score)::DOUBLE AS avg_score
FROM raw_order_reviews r JOIN cats ON r.order_id = cats.order_id
GROUP BY category
