-- The 20 best mean review scores among sellers with at least 5 reviewed orders.
WITH s AS (SELECT DISTINCT order_id, seller_id FROM raw_order_items),
a AS (
  SELECT s.seller_id, count(*) AS reviews, avg(r.review_score) AS avg_score
  FROM raw_order_reviews r JOIN s ON r.order_id = s.order_id GROUP BY s.seller_id HAVING count(*) >= 5)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_score DESC, reviews DESC, seller_id)::INTEGER AS rank, seller_id,
         reviews::BIGINT AS reviews, avg_score::DOUBLE AS avg_score FROM a) WHERE rank <= 20
