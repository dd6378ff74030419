-- The review fact.
SELECT review_id, order_id, review_score, review_creation_date FROM raw_order_reviews
