-- Users with at least one alert in the fraud fact.
SELECT DISTINCT user_id FROM {{fct_fraud}} WHERE user_id IS NOT NULL
