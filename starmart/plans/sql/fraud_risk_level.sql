-- Fraud score rounded to cents, then banded.
WITH p AS (SELECT DISTINCT * FROM payment_records),
d AS (SELECT payment_id, created_at, CAST(CAST(fraud_score AS VARCHAR) AS DECIMAL(10,2)) AS s FROM p)
SELECT payment_id, created_at, s AS fraud_score_rounded,
       CASE WHEN s >= 0.8 THEN 'high' WHEN s >= 0.5 THEN 'medium' WHEN s >= 0.2 THEN 'low' ELSE 'minimal' END AS fraud_risk_level
FROM d
