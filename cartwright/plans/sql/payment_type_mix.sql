-- Rows, orders, value, share of all value and mean installments per payment type.
SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
       sum(payment_value)::DECIMAL(18, 2) AS value,
       (sum(payment_value) * 100 / NULLIF(sum(sum(payment_value)) OVER (), 0))::DOUBLE AS share,
       avg(payment_installments)::DOUBLE AS avg_installments
FROM raw_order_payments GROUP BY payment_type
