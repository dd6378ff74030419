-- The payment fact.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM raw_order_payments
