-- Customers by month of first purchase, and who of them bought in each later month.
WITH bought AS (
  SELECT customer_unique_id AS who, date_trunc('month', order_purchase_timestamp) AS month
  FROM raw_orders JOIN raw_customers USING (customer_id)),
dated AS (SELECT *, min(month) OVER (PARTITION BY who) AS first_month FROM bought),
counted AS (
  SELECT CAST(first_month AS DATE) AS cohort, CAST(date_diff('month', first_month, month) AS INT) AS months_since,
         count(DISTINCT who) AS customers, count(*) AS orders FROM dated GROUP BY 1, 2)
SELECT *, customers / first_value(customers) OVER (PARTITION BY cohort ORDER BY months_since) AS share FROM counted
