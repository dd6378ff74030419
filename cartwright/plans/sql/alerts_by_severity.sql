-- Alerts per severity in the fraud fact.
SELECT severity, count(*)::BIGINT AS alerts FROM {{fct_fraud}} GROUP BY severity
