-- The five users with the largest alerted amount in the fraud fact.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sum(amount) DESC, user_id)::INTEGER AS rank, user_id,
         sum(amount)::DECIMAL(18, 2) AS total_fraud
  FROM {{fct_fraud}} WHERE user_id IS NOT NULL GROUP BY user_id) WHERE rank <= 5
