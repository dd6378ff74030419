-- Alert ids that occur more than once among the raw alert rows.
SELECT alert_id AS unique_field, count(*)::BIGINT AS n_records FROM {{fraud_alerts}}
WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1
